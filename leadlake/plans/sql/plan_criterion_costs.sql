-- Every plan against every eligible lead: which criteria the lead fails.
WITH failures AS (
    SELECT p.downplancode, list_filter([
        CASE WHEN p.labelfor IS NOT NULL AND (p.labelfor IS DISTINCT FROM e.phone) THEN 'labelfor' END,
        CASE WHEN p.comcode IS NOT NULL AND (p.comcode IS DISTINCT FROM e.comcode) THEN 'comcode' END,
        CASE WHEN p.infotype IS NOT NULL AND (p.infotype IS DISTINCT FROM e.infotype) THEN 'infotype' END,
        CASE WHEN p.gettype IS NOT NULL AND (p.gettype IS DISTINCT FROM e.gettype) THEN 'gettype' END,
        CASE WHEN p.dataprovince IS NOT NULL AND (p.dataprovince IS DISTINCT FROM e.dataprovince) THEN 'dataprovince' END,
        CASE WHEN p.datacity IS NOT NULL AND (p.datacity IS DISTINCT FROM e.datacity) THEN 'datacity' END,
        CASE WHEN p.isptninput IS NOT NULL AND (p.isptninput IS DISTINCT FROM e.isptninput) THEN 'isptninput' END,
        CASE WHEN p.isselfcreate IS NOT NULL AND (p.isselfcreate IS DISTINCT FROM e.isselfcreate) THEN 'isselfcreate' END,
        CASE WHEN p.labelfir IS NOT NULL AND (p.labelfir IS DISTINCT FROM e.labelfir) THEN 'labelfir' END,
        CASE WHEN p.string4 IS NOT NULL AND (p.string4 IS DISTINCT FROM e.guidenum) THEN 'string4' END,
        CASE WHEN p.string5 IS NOT NULL AND (p.string5 IS DISTINCT FROM e.string3) THEN 'string5' END,
        CASE WHEN p.string6 IS NOT NULL AND (p.string6 IS DISTINCT FROM e.string6) THEN 'string6' END,
        CASE WHEN p.string8 IS NOT NULL AND (p.string8 IS DISTINCT FROM e.string10) THEN 'string8' END,
        CASE WHEN p.string9 IS NOT NULL AND (p.string9 IS DISTINCT FROM e.string7 OR p.string9 IS DISTINCT FROM e.string9) THEN 'string9' END,
        CASE WHEN p.string10 IS NOT NULL AND (p.string10 IS DISTINCT FROM e.string25) THEN 'string10' END,
        CASE WHEN p.string11 IS NOT NULL AND (p.string11 IS DISTINCT FROM e.string14) THEN 'string11' END,
        CASE WHEN p.string12 IS NOT NULL AND (p.string12 IS DISTINCT FROM e.string26) THEN 'string12' END,
        CASE WHEN p.string13 IS NOT NULL AND (p.string13 IS DISTINCT FROM e.string43) THEN 'string13' END,
        CASE WHEN p.string14 IS NOT NULL AND (p.string14 IS DISTINCT FROM e.string42) THEN 'string14' END
    ], lambda c: c IS NOT NULL) AS failed
    FROM dp_down_plan p CROSS JOIN (SELECT * FROM dp_list_cust WHERE isblack = 'N' AND isptninput = 'N' AND string1 = 'N' AND downstate = '0' AND zyoutdate IS NULL) e
), criteria AS (
    SELECT downplancode, criterion FROM (
        UNPIVOT dp_down_plan ON labelfor, comcode, infotype, gettype, dataprovince, datacity, isptninput, isselfcreate, labelfir, string4, string5, string6, string8, string9, string10, string11, string12, string13, string14 INTO NAME criterion VALUE wanted
    )
)
SELECT c.downplancode, c.criterion,
       count(*) FILTER (len(failed) = 0) AS n_leads,
       count(*) FILTER (len(failed) = 0 OR failed = [c.criterion]) AS n_without
FROM criteria c LEFT JOIN failures f USING (downplancode)
GROUP BY ALL
