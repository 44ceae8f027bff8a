-- Uploaded rows per batch, zero included.
SELECT guidenum, count(*) FILTER (WHERE uplpadstate = '1') AS n_uploaded
FROM dp_input_opt
GROUP BY guidenum
