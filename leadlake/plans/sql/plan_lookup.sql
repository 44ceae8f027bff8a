-- The first plan by code, all 39 columns as stored.
SELECT downplancode, labelfor, comcode, infotype, gettype, dataprovince, datacity, isptninput, isselfcreate, labelfir, string4, string5, string6, string8, string9, string10, string11, string12, string13, string14, listtype, datesource, downcount, smakedate, emakedate, slatestcontactdate, elatestcontactdate, sbuydate, ebuydate, ssenddate, esenddate, inputdate, qxflag, labeltyd, string7, date1, date1l, date2, date2l
FROM dp_down_plan
WHERE downplancode = (SELECT min(downplancode) FROM dp_down_plan)
