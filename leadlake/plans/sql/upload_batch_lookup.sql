-- The first uploaded row of each batch.
SELECT guidenum, filepath, operator, csvmodel, datapurpose FROM (
  SELECT guidenum, filepath, operator, csvmodel, datapurpose,
         count(*) OVER (PARTITION BY guidenum) AS n_uploaded,
         row_number() OVER (PARTITION BY guidenum
                            ORDER BY filepath NULLS LAST, operator NULLS LAST,
                                     csvmodel NULLS LAST, datapurpose NULLS LAST) AS rn
  FROM dp_input_opt
  WHERE uplpadstate = '1'
) f
WHERE rn = 1
