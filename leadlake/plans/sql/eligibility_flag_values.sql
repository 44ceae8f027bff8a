-- Raw values of the eligibility flags with their lead counts.
SELECT 'isblack' AS flag, isblack AS value, count(*) AS n_leads FROM dp_list_cust GROUP BY isblack
UNION ALL
SELECT 'isptninput' AS flag, isptninput AS value, count(*) AS n_leads FROM dp_list_cust GROUP BY isptninput
UNION ALL
SELECT 'string1' AS flag, string1 AS value, count(*) AS n_leads FROM dp_list_cust GROUP BY string1
UNION ALL
SELECT 'downstate' AS flag, downstate AS value, count(*) AS n_leads FROM dp_list_cust GROUP BY downstate
