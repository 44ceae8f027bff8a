-- Phones on two or more lines of one batch.
WITH lines AS (SELECT DISTINCT guidenum, line_no, mphone FROM upload_lines WHERE mphone IS NOT NULL)
SELECT guidenum, mphone, count(*) AS n_lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM lines
GROUP BY guidenum, mphone
HAVING count(*) >= 2
