"""Record and table schemas.

Every business column is a nullable string, kept exactly as it arrives:
never trimmed, cast or case-folded.  The field lists below are the wire
format of the five message topics and must not be renamed or reordered.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of each topic's record, in declaration order (the wire format).
TOPIC_FIELDS: dict[str, tuple[str, ...]] = {
    "zengxian": (
        "id", "transno", "serviceid", "partners", "channel", "theme", "name", "phone", "sex",
        "birth", "idtype", "idno", "dataprovince", "datacity", "caddress", "datacounty",
        "sendlatestprd", "sendlatestdate", "czipcode", "relationship",
    ),
    "celue": (
        "id", "hanghao", "xiafaceluemingcheng", "xiafashi", "xiafabumen", "xiafasheng",
        "xiafajigou", "guishujigou", "huodongyue", "xiafaliang", "mingdanleixing",
        "mingdanxiangshu", "shujuguishusheng", "shujuguishushi", "dingshiqi",
        "youxiaoqijiezhi", "youxianji", "youxiaoqiqishi", "xiafajileiliang",
    ),
    "jihua": (
        "id", "hanghao", "xiafajihuamingcheng", "xiafafangshi", "xiafabumen", "xiafasheng",
        "xiafashi", "huodongyue", "shifouchaijie", "chaijiefenshu", "xiafariqi", "xiafaliang",
        "mingdanleixing", "mingdanxiangshu", "youxianji",
    ),
    "xiaoshou": (
        "id", "hanghao", "shujuguishujigou", "shujuguishusheng", "shujuguishushi",
        "mingdanleixing", "mingdanxiangshu", "shoujihaoma", "xingming", "xingbie", "shengri",
        "nianling", "shujulaiyuan", "yewumoshi", "fugaileixing", "beizhu",
    ),
    "xiuzheng": ("id", "xingming", "shoujihaoma", "hanghao"),
}

TOPICS: tuple[str, ...] = tuple(TOPIC_FIELDS)

RECORD_KEY = "id"


def string_struct(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def record_schema(topic: str) -> T.StructType:
    """The all-string record of one topic."""
    return string_struct(TOPIC_FIELDS[topic])


# The message envelope as it lands from the broker.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("msg_partition", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("msg_ts", T.TimestampType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

# Identity of one message, and its arrival order.
MESSAGE_ID = ("topic", "msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_ts", "msg_partition", "msg_offset")

# Lead pool columns.
LEAD_COLUMNS = (
    "id", "phone", "comcode", "infotype", "gettype", "dataprovince", "datacity", "labelfir",
    "isselfcreate", "guidenum", "isblack", "isptninput", "zyoutdate", "downstate", "string1",
    "string3", "string6", "string7", "string9", "string10", "string14", "string25", "string26",
    "string42", "string43",
)

# Dispatch plan columns: the code, the 19 criteria cells, then 19 settings.
PLAN_CRITERIA_COLUMNS = (
    "labelfor", "comcode", "infotype", "gettype", "dataprovince", "datacity", "isptninput",
    "isselfcreate", "labelfir", "string4", "string5", "string6", "string8", "string9",
    "string10", "string11", "string12", "string13", "string14",
)
PLAN_SETTING_COLUMNS = (
    "listtype", "datesource", "downcount", "smakedate", "emakedate", "slatestcontactdate",
    "elatestcontactdate", "sbuydate", "ebuydate", "ssenddate", "esenddate", "inputdate",
    "qxflag", "labeltyd", "string7", "date1", "date1l", "date2", "date2l",
)
PLAN_COLUMNS = ("downplancode",) + PLAN_CRITERIA_COLUMNS + PLAN_SETTING_COLUMNS

UPLOAD_COLUMNS = ("guidenum", "uplpadstate", "filepath", "operator", "csvmodel", "datapurpose")
UPLOAD_LINE_COLUMNS = ("guidenum", "line_no", "citycode", "mphone", "ptnname")
STAGING_COLUMNS = ("citycode", "mphone", "ptnname")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "lead_messages": ENVELOPE_SCHEMA,
    "dp_list_cust": string_struct(LEAD_COLUMNS),
    "dp_down_plan": string_struct(PLAN_COLUMNS),
    "dp_input_opt": string_struct(UPLOAD_COLUMNS),
    "dp_guidenum_field": T.StructType([
        T.StructField("guidenum", T.StringType(), False),
        T.StructField("orderno", T.IntegerType(), True),
        T.StructField("mfield", T.StringType(), True),
        T.StructField("worthtype", T.StringType(), True),
    ]),
    "upload_lines": T.StructType([
        T.StructField("guidenum", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("citycode", T.StringType(), True),
        T.StructField("mphone", T.StringType(), True),
        T.StructField("ptnname", T.StringType(), True),
    ]),
    "xiaoshou_base": record_schema("xiaoshou"),
}
