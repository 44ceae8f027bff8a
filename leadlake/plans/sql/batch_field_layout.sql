-- Each batch's fields numbered in declared order.
SELECT guidenum,
       CAST(row_number() OVER (PARTITION BY guidenum
                               ORDER BY orderno NULLS FIRST, mfield NULLS FIRST, worthtype NULLS FIRST) AS INTEGER) AS position,
       mfield AS field, worthtype
FROM dp_guidenum_field
