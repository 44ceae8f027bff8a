-- Every plan against every other: the inner plan has all criteria of the outer one, or reaches nobody.
WITH plans AS (SELECT *, coalesce(isptninput <> 'N', false) AS dead FROM dp_down_plan),
pairs AS (
    SELECT i.downplancode AS inner_plan, o.downplancode AS outer_plan,
           i.dead OR (NOT o.dead
               AND (o.labelfor IS NULL OR o.labelfor IS NOT DISTINCT FROM i.labelfor)
               AND (o.comcode IS NULL OR o.comcode IS NOT DISTINCT FROM i.comcode)
               AND (o.infotype IS NULL OR o.infotype IS NOT DISTINCT FROM i.infotype)
               AND (o.gettype IS NULL OR o.gettype IS NOT DISTINCT FROM i.gettype)
               AND (o.dataprovince IS NULL OR o.dataprovince IS NOT DISTINCT FROM i.dataprovince)
               AND (o.datacity IS NULL OR o.datacity IS NOT DISTINCT FROM i.datacity)
               AND (o.isselfcreate IS NULL OR o.isselfcreate IS NOT DISTINCT FROM i.isselfcreate)
               AND (o.labelfir IS NULL OR o.labelfir IS NOT DISTINCT FROM i.labelfir)
               AND (o.string4 IS NULL OR o.string4 IS NOT DISTINCT FROM i.string4)
               AND (o.string5 IS NULL OR o.string5 IS NOT DISTINCT FROM i.string5)
               AND (o.string6 IS NULL OR o.string6 IS NOT DISTINCT FROM i.string6)
               AND (o.string8 IS NULL OR o.string8 IS NOT DISTINCT FROM i.string8)
               AND (o.string9 IS NULL OR o.string9 IS NOT DISTINCT FROM i.string9)
               AND (o.string10 IS NULL OR o.string10 IS NOT DISTINCT FROM i.string10)
               AND (o.string11 IS NULL OR o.string11 IS NOT DISTINCT FROM i.string11)
               AND (o.string12 IS NULL OR o.string12 IS NOT DISTINCT FROM i.string12)
               AND (o.string13 IS NULL OR o.string13 IS NOT DISTINCT FROM i.string13)
               AND (o.string14 IS NULL OR o.string14 IS NOT DISTINCT FROM i.string14)
           ) AS inside
    FROM plans i JOIN plans o ON i.downplancode <> o.downplancode
)
SELECT a.inner_plan, a.outer_plan, b.inside AS same
FROM pairs a JOIN pairs b ON a.inner_plan = b.outer_plan AND a.outer_plan = b.inner_plan
WHERE a.inside
