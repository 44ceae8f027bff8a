-- File lines whose phone belongs to pool leads.
WITH lines AS (SELECT DISTINCT guidenum, line_no, mphone FROM upload_lines WHERE mphone IS NOT NULL),
     phones AS (SELECT phone, count(*) AS n_leads FROM dp_list_cust WHERE phone IS NOT NULL GROUP BY phone)
SELECT l.guidenum, l.line_no, l.mphone, p.n_leads
FROM lines l JOIN phones p ON l.mphone = p.phone
