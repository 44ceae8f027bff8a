-- Pool leads that may be dispatched at all.
SELECT l.id, l.phone, l.comcode, l.infotype, l.gettype, l.dataprovince, l.datacity, l.labelfir, l.isselfcreate, l.guidenum, l.isblack, l.isptninput, l.zyoutdate, l.downstate, l.string1, l.string3, l.string6, l.string7, l.string9, l.string10, l.string14, l.string25, l.string26, l.string42, l.string43
FROM dp_list_cust l
WHERE l.isblack = 'N' AND l.isptninput = 'N' AND l.string1 = 'N' AND l.downstate = '0' AND l.zyoutdate IS NULL
