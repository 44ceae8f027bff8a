-- Active criterion cells, active rule count and contradiction per plan.
SELECT downplancode,
       list_sort(list_filter([CASE WHEN labelfor IS NOT NULL THEN 'labelfor' END, CASE WHEN comcode IS NOT NULL THEN 'comcode' END, CASE WHEN infotype IS NOT NULL THEN 'infotype' END, CASE WHEN gettype IS NOT NULL THEN 'gettype' END, CASE WHEN dataprovince IS NOT NULL THEN 'dataprovince' END, CASE WHEN datacity IS NOT NULL THEN 'datacity' END, CASE WHEN isptninput IS NOT NULL THEN 'isptninput' END, CASE WHEN isselfcreate IS NOT NULL THEN 'isselfcreate' END, CASE WHEN labelfir IS NOT NULL THEN 'labelfir' END, CASE WHEN string4 IS NOT NULL THEN 'string4' END, CASE WHEN string5 IS NOT NULL THEN 'string5' END, CASE WHEN string6 IS NOT NULL THEN 'string6' END, CASE WHEN string8 IS NOT NULL THEN 'string8' END, CASE WHEN string9 IS NOT NULL THEN 'string9' END, CASE WHEN string10 IS NOT NULL THEN 'string10' END, CASE WHEN string11 IS NOT NULL THEN 'string11' END, CASE WHEN string12 IS NOT NULL THEN 'string12' END, CASE WHEN string13 IS NOT NULL THEN 'string13' END, CASE WHEN string14 IS NOT NULL THEN 'string14' END], lambda x: x IS NOT NULL)) AS criteria,
       CAST(CASE WHEN labelfor IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN comcode IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN infotype IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN gettype IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN dataprovince IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN datacity IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN isptninput IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN isselfcreate IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN labelfir IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string4 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string5 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string9 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string6 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string8 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string9 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string10 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string11 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string12 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string13 IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN string14 IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS n_rules,
       (isptninput IS NOT NULL AND isptninput <> 'N') AS contradicts
FROM dp_down_plan
