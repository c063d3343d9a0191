"""Relational building blocks of the reports: members, growth series, shops, sales, points."""
