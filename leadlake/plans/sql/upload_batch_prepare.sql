-- Count, first uploaded row and staging table per batch with an uploaded row.
SELECT guidenum, n_uploaded, filepath, operator, csvmodel, datapurpose,
       CASE WHEN filepath IS NOT NULL AND datapurpose = 'CC' THEN 'temp_duplicate_removal_csv_CC' END AS staging_table
FROM (
  SELECT guidenum, filepath, operator, csvmodel, datapurpose,
         count(*) OVER (PARTITION BY guidenum) AS n_uploaded,
         row_number() OVER (PARTITION BY guidenum
                            ORDER BY filepath NULLS LAST, operator NULLS LAST,
                                     csvmodel NULLS LAST, datapurpose NULLS LAST) AS rn
  FROM dp_input_opt
  WHERE uplpadstate = '1'
) f
WHERE rn = 1
