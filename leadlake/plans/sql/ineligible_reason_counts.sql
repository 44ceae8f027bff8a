-- Pool leads failing each eligibility condition, and failing only it.
SELECT 'isblack' AS reason,
       count(*) FILTER (WHERE l.isblack IS DISTINCT FROM 'N') AS n_leads,
       count(*) FILTER (WHERE l.isblack IS DISTINCT FROM 'N' AND CAST(l.isblack IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.isptninput IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.string1 IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.downstate IS DISTINCT FROM '0' AS INTEGER) + CAST(l.zyoutdate IS NOT NULL AS INTEGER) = 1) AS n_only
FROM dp_list_cust l
UNION ALL
SELECT 'isptninput' AS reason,
       count(*) FILTER (WHERE l.isptninput IS DISTINCT FROM 'N') AS n_leads,
       count(*) FILTER (WHERE l.isptninput IS DISTINCT FROM 'N' AND CAST(l.isblack IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.isptninput IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.string1 IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.downstate IS DISTINCT FROM '0' AS INTEGER) + CAST(l.zyoutdate IS NOT NULL AS INTEGER) = 1) AS n_only
FROM dp_list_cust l
UNION ALL
SELECT 'string1' AS reason,
       count(*) FILTER (WHERE l.string1 IS DISTINCT FROM 'N') AS n_leads,
       count(*) FILTER (WHERE l.string1 IS DISTINCT FROM 'N' AND CAST(l.isblack IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.isptninput IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.string1 IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.downstate IS DISTINCT FROM '0' AS INTEGER) + CAST(l.zyoutdate IS NOT NULL AS INTEGER) = 1) AS n_only
FROM dp_list_cust l
UNION ALL
SELECT 'downstate' AS reason,
       count(*) FILTER (WHERE l.downstate IS DISTINCT FROM '0') AS n_leads,
       count(*) FILTER (WHERE l.downstate IS DISTINCT FROM '0' AND CAST(l.isblack IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.isptninput IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.string1 IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.downstate IS DISTINCT FROM '0' AS INTEGER) + CAST(l.zyoutdate IS NOT NULL AS INTEGER) = 1) AS n_only
FROM dp_list_cust l
UNION ALL
SELECT 'zyoutdate' AS reason,
       count(*) FILTER (WHERE l.zyoutdate IS NOT NULL) AS n_leads,
       count(*) FILTER (WHERE l.zyoutdate IS NOT NULL AND CAST(l.isblack IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.isptninput IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.string1 IS DISTINCT FROM 'N' AS INTEGER) + CAST(l.downstate IS DISTINCT FROM '0' AS INTEGER) + CAST(l.zyoutdate IS NOT NULL AS INTEGER) = 1) AS n_only
FROM dp_list_cust l
