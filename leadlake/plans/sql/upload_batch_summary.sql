-- Rows, uploaded rows, routing, declared fields and file lines per batch.
WITH routed AS (
  SELECT guidenum FROM (
    SELECT guidenum, filepath, operator, csvmodel, datapurpose,
         count(*) OVER (PARTITION BY guidenum) AS n_uploaded,
         row_number() OVER (PARTITION BY guidenum
                            ORDER BY filepath NULLS LAST, operator NULLS LAST,
                                     csvmodel NULLS LAST, datapurpose NULLS LAST) AS rn
  FROM dp_input_opt
  WHERE uplpadstate = '1'
  ) f
  WHERE rn = 1 AND filepath IS NOT NULL AND datapurpose = 'CC'
), base AS (
  SELECT guidenum, count(*) AS n_rows, count(*) FILTER (WHERE uplpadstate = '1') AS n_uploaded
  FROM dp_input_opt GROUP BY guidenum
), nf AS (
  SELECT guidenum, count(*) AS n FROM dp_guidenum_field GROUP BY guidenum
), nl AS (
  SELECT guidenum, count(DISTINCT line_no) AS n FROM upload_lines GROUP BY guidenum
)
SELECT b.guidenum, b.n_rows, b.n_uploaded,
       (r.guidenum IS NOT NULL) AS routed,
       coalesce(nf.n, 0) AS n_fields,
       coalesce(nl.n, 0) AS n_lines
FROM base b
LEFT JOIN routed r ON r.guidenum = b.guidenum
LEFT JOIN nf ON nf.guidenum = b.guidenum
LEFT JOIN nl ON nl.guidenum = b.guidenum
