"""Agent-log schemas.

Schemas are fixed before a job starts and never inferred.  The same field lists
drive JSON decoding and the declared tables, so one definition serves the wire,
the table and the SQL view.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The flat agent-log record, in declaration order (69 columns).  On the wire the
# event time is carried in a field named event_timestamp.
FLAT_FIELDS_DDL = """
Ver STRING, Mid STRING, Plugin STRING, Tag STRING, Time BIGINT, process_timestamp TIMESTAMP,
Type INT, Op INT, OptPid BIGINT, OptProcPath STRING, OptFileSize INT, OptModifyTime BIGINT,
OptProcName STRING, OptCmdline STRING, OptPPid BIGINT, OptStdin STRING, OptStdout STRING,
OptProcMd5 STRING, OptProcUserName STRING, OptProcUid BIGINT, OptProcGroupName STRING,
OptProcGid BIGINT, OptScanResult INT, OptScanExt INT, OptScanVirusName STRING, OptProcPName STRING,
OptProcPPath STRING, OptProcPCmdline STRING, OptProcPUsername STRING, OptProcPUid BIGINT,
OptProcPGroupName STRING, OptProcPGid BIGINT, OptProcPidTree STRING, OptProcPStdin STRING,
OptProcPStdout STRING, OptFilePMd5 STRING, OptFilePSize STRING, OptFilePModifyTime STRING,
SubFileName STRING, SubFilePath STRING, SubPid BIGINT, SubProcCmdline STRING, SubUserName STRING,
SubUid BIGINT, SubGroupName STRING, SubGid BIGINT, SubProcStdin STRING, SubProcStdout STRING,
SubFileSize BIGINT, SubModifyTime BIGINT, SubFileMd5 STRING, SubFileType INT, SubScanResult INT,
SubLIP STRING, SubRIP STRING, SubLPort INT, SubRPort INT, SubNetStatus STRING, SubNetProto STRING,
LogName STRING, LogText STRING, LogOffset BIGINT, Platform INT, OsVersion STRING, Os6432 INT,
IPList STRING, EdrVersion STRING, EventId BIGINT, event_time TIMESTAMP
"""

# Fields that the shorter flat forms leave out: the 54-column form drops the
# fifteen OptScanExt..OptFilePModifyTime fields, the 53-column form also EventId.
SCAN_AND_PARENT_FIELDS = (
    "OptScanExt", "OptScanVirusName", "OptProcPName", "OptProcPPath", "OptProcPCmdline",
    "OptProcPUsername", "OptProcPUid", "OptProcPGroupName", "OptProcPGid", "OptProcPidTree",
    "OptProcPStdin", "OptProcPStdout", "OptFilePMd5", "OptFilePSize", "OptFilePModifyTime",
)

# The nested payload (Rawlog) in its full 47-field form.  EventTime is the wire key Time.
NESTED_PAYLOAD_DDL = """
EventTime BIGINT, Type INT, Op INT, OptPid BIGINT, OptProcPath STRING, OptFileSize INT,
OptModifyTime BIGINT, OptProcName STRING, OptCmdline STRING, OptPPid BIGINT, OptStdin STRING,
OptStdout STRING, OptProcMd5 STRING, OptProcUserName STRING, OptProcUid BIGINT,
OptProcGroupName STRING, OptProcGid BIGINT, OptScanResult INT, SubFileName STRING,
SubFilePath STRING, SubPid BIGINT, SubProcCmdline STRING, SubUserName STRING, SubUid BIGINT,
SubGroupName STRING, SubGid BIGINT, SubProcStdin STRING, SubProcStdout STRING, SubFileSize BIGINT,
SubModifyTime BIGINT, SubFileMd5 STRING, SubFileType INT, SubScanResult INT, SubLIP STRING,
SubRIP STRING, SubLPort INT, SubRPort INT, SubNetStatus STRING, SubNetProto STRING, LogName STRING,
LogText STRING, LogOffset BIGINT, Platform INT, OsVersion STRING, Os6432 INT, IPList STRING,
EdrVersion STRING
"""

# The small nested payload (16 fields).
SMALL_PAYLOAD_DDL = """
id STRING, OptCmdline STRING, OptProcPath STRING, Op INT, Type INT, OptProcMd5 STRING,
OptStdin STRING, OptPPid BIGINT, OptFileSize BIGINT, SubFileMd5 STRING, OptModifyTime STRING,
SubFilePath STRING, SubPid BIGINT, OptProcName STRING, OptPid BIGINT, EventTime BIGINT
"""

# The six-field envelope, all strings, in declared-table order.
ENVELOPE_DDL = "Ver STRING, Mid STRING, Plugin STRING, Tag STRING, Rawlog STRING, Time STRING"


_SIMPLE_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "TIMESTAMP": T.TimestampType(), "BOOLEAN": T.BooleanType(), "BINARY": T.BinaryType(),
    "DOUBLE": T.DoubleType(),
}


def ddl_to_struct(ddl: str) -> T.StructType:
    """``name TYPE, ...`` with simple types, as a StructType (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ.upper()], True))
    return T.StructType(fields)


FLAT_SCHEMA = ddl_to_struct(FLAT_FIELDS_DDL)
FLAT_54_SCHEMA = T.StructType([f for f in FLAT_SCHEMA.fields if f.name not in SCAN_AND_PARENT_FIELDS])
FLAT_53_SCHEMA = T.StructType([f for f in FLAT_54_SCHEMA.fields if f.name != "EventId"])
NESTED_PAYLOAD_SCHEMA = ddl_to_struct(NESTED_PAYLOAD_DDL)
SMALL_PAYLOAD_SCHEMA = ddl_to_struct(SMALL_PAYLOAD_DDL)
ENVELOPE_SCHEMA = ddl_to_struct(ENVELOPE_DDL)

FLAT_SCHEMAS = {69: FLAT_SCHEMA, 54: FLAT_54_SCHEMA, 53: FLAT_53_SCHEMA}

# Machine attributes that agents report with every event.
MACHINE_ATTRIBUTES = ("Platform", "OsVersion", "Os6432", "IPList", "EdrVersion")
