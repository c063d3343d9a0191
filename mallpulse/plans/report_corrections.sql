WITH published AS (SELECT * FROM (@published@)),
revised AS (SELECT * FROM (@revised@)),
both_sides AS (
    SELECT end_date, mall_name, unnest(['n_uniq_member', 'total_purchase', 'n_transaction', 'total_point_issue', 'cum_unique_purchaser']) AS figure,
           unnest([CAST(coalesce(p.n_uniq_member, 0) AS DECIMAL(28, 2)), coalesce(p.total_purchase, 0), coalesce(p.n_transaction, 0),
                   coalesce(p.total_point_issue, 0), coalesce(p.cum_unique_purchaser, 0)]) AS published,
           unnest([CAST(coalesce(r.n_uniq_member, 0) AS DECIMAL(28, 2)), coalesce(r.total_purchase, 0), coalesce(r.n_transaction, 0),
                   coalesce(r.total_point_issue, 0), coalesce(r.cum_unique_purchaser, 0)]) AS revised
    FROM published p FULL JOIN revised r USING (end_date, mall_name)
)
SELECT end_date, mall_name, figure, CAST(published AS DECIMAL(28, 2)) AS published, CAST(revised AS DECIMAL(28, 2)) AS revised
FROM both_sides WHERE published <> revised
