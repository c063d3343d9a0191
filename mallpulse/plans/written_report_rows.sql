-- Rows written per report for the week ending 2015-12-14.
SELECT report, row_count AS rows_written FROM (@weekly_report_rows@)
