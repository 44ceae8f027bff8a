-- The CC staging table after loading the lines of routed batches, one line per city code.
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
), lines AS (
  SELECT DISTINCT u.guidenum, u.line_no, u.citycode, u.mphone, u.ptnname
  FROM upload_lines u JOIN routed r ON u.guidenum = r.guidenum
  WHERE u.citycode IS NOT NULL
)
SELECT citycode, mphone, ptnname FROM (
  SELECT *, row_number() OVER (PARTITION BY citycode ORDER BY line_no DESC, guidenum DESC) AS rn
  FROM lines
) x
WHERE rn = 1
