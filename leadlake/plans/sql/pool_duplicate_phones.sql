-- Phones held by two or more pool leads.
SELECT l.phone, count(*) AS n_leads, count(*) FILTER (WHERE l.isblack = 'N' AND l.isptninput = 'N' AND l.string1 = 'N' AND l.downstate = '0' AND l.zyoutdate IS NULL) AS n_eligible
FROM dp_list_cust l
WHERE l.phone IS NOT NULL
GROUP BY l.phone
HAVING count(*) >= 2
