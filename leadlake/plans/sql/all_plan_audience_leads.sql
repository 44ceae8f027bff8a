-- Every (plan, lead) pair of the dispatch lists.
SELECT downplancode, id FROM (
SELECT p.downplancode, l.*
  FROM dp_down_plan p JOIN dp_list_cust l
    ON l.isblack = 'N' AND l.isptninput = 'N' AND l.string1 = 'N' AND l.downstate = '0' AND l.zyoutdate IS NULL
    AND (p.labelfor IS NULL OR l.phone = p.labelfor)
    AND (p.comcode IS NULL OR l.comcode = p.comcode)
    AND (p.infotype IS NULL OR l.infotype = p.infotype)
    AND (p.gettype IS NULL OR l.gettype = p.gettype)
    AND (p.dataprovince IS NULL OR l.dataprovince = p.dataprovince)
    AND (p.datacity IS NULL OR l.datacity = p.datacity)
    AND (p.isptninput IS NULL OR l.isptninput = p.isptninput)
    AND (p.isselfcreate IS NULL OR l.isselfcreate = p.isselfcreate)
    AND (p.labelfir IS NULL OR l.labelfir = p.labelfir)
    AND (p.string4 IS NULL OR l.guidenum = p.string4)
    AND (p.string5 IS NULL OR l.string3 = p.string5)
    AND (p.string9 IS NULL OR l.string7 = p.string9)
    AND (p.string6 IS NULL OR l.string6 = p.string6)
    AND (p.string8 IS NULL OR l.string10 = p.string8)
    AND (p.string9 IS NULL OR l.string9 = p.string9)
    AND (p.string10 IS NULL OR l.string25 = p.string10)
    AND (p.string11 IS NULL OR l.string14 = p.string11)
    AND (p.string12 IS NULL OR l.string26 = p.string12)
    AND (p.string13 IS NULL OR l.string43 = p.string13)
    AND (p.string14 IS NULL OR l.string42 = p.string14)
) m
