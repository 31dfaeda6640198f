"""Declarative specs of the CRM objects and the one snapshot operator.

Every CRM object follows the same shape: parse the typed columns of its raw
extract history, keep the newest version per record id, drop the load-date
columns. Only the column rules differ, so each object is a spec, and adding
an object means adding a spec, not a pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from crmlake.functions.parsing import (
    amount_sql,
    flag_sql,
    normalize_identifier,
    number_sql,
    timestamp_sql,
    whole_number_sql,
    parse_date,
    parse_double,
    parse_flag,
    parse_float,
    parse_int,
    parse_long,
    parse_timestamp,
    round_amount,
)
from crmlake.operators.columns import clean_table, drop_ingestion_columns
from crmlake.operators.latest import latest_per_key, newest_first

VERSION_COLUMNS = ("lastmodifieddate", "etlinserttime")


@dataclass(frozen=True)
class EntitySpec:
    """Column rules of one CRM object.

    ``timestamps`` should name the two version columns first; they are always
    parsed. ``trim_all`` trims every column as text before typing, and then
    the key itself is cleaned, so ids differing only in case merge.
    """

    name: str
    table: str
    timestamps: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    integers: tuple[str, ...] = ()
    longs: tuple[str, ...] = ()
    floats: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    trim_all: bool = False
    key: str = "id"

    @property
    def typed_columns(self) -> dict[str, tuple[str, ...]]:
        return {
            "time": tuple(dict.fromkeys(VERSION_COLUMNS + self.timestamps)),
            "flag": self.flags,
            "integer": self.integers,
            "long": self.longs,
            "float": self.floats,
            "double": self.doubles,
            "date": self.dates,
            "amount": self.amounts,
        }


PARSERS = {
    "time": parse_timestamp,
    "flag": parse_flag,
    "integer": parse_int,
    "long": parse_long,
    "float": parse_float,
    "double": parse_double,
    "date": parse_date,
    "amount": round_amount,
}

# The same rules as SQL text over a SQL expression, for plans built in one call.
PARSER_SQL = {
    "time": timestamp_sql,
    "flag": flag_sql,
    "integer": whole_number_sql,
    "long": partial(whole_number_sql, sql_type="bigint"),
    "float": number_sql,
    "double": partial(number_sql, sql_type="double"),
    "amount": amount_sql,
}


def type_columns(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Apply the spec's parsers in one projection, keeping column order."""
    df = clean_table(raw) if spec.trim_all else raw
    exprs = {}
    for kind, names in spec.typed_columns.items():
        for name in names:
            exprs[name] = PARSERS[kind](name)
    for name in spec.identifiers:
        exprs[name] = normalize_identifier(name)
    return df.withColumns(exprs)


def snapshot(raw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Current state: the newest typed version of every record.

    Newest means the latest parsed ``lastmodifieddate``, then the latest
    ``etlinserttime``; a NULL time loses to any time. Soft-deleted versions
    stay. All other columns pass through in their raw order.
    """
    typed = type_columns(raw, spec)
    current = latest_per_key(typed, [spec.key], newest_first(*VERSION_COLUMNS))
    return drop_ingestion_columns(current)


CASES = EntitySpec(
    name="snapshot_cases",
    table="object_case",
    timestamps=(
        "lastmodifieddate", "etlinserttime", "closeddate", "createddate", "lastreferenceddate",
        "lastvieweddate", "date_time_answered__c", "enddate__c", "exact_creation_date__c",
        "planned_end_date__c", "startdate__c", "start_date__c", "date_time_reopened__c",
    ),
    flags=("isclosed", "isdeleted", "isescalated", "call_me_back__c", "x2nd_line_help__c"),
    integers=("number_of_times_reopened__c",),
    identifiers=("exact_id__c",),
)

ACCOUNTS = EntitySpec(
    name="snapshot_accounts",
    table="object_account",
    timestamps=("lastmodifieddate", "etlinserttime", "enddate__c"),
    flags=("controlledrelease__c", "ispartner", "active__c"),
    identifiers=("exact_id__c",),
    amounts=("contract_value__c",),
)

CASE_COMMENTS = EntitySpec(
    name="snapshot_case_comments",
    table="object_casecomment",
    timestamps=("lastmodifieddate", "etlinserttime", "createddate"),
)

USERS = EntitySpec(
    name="snapshot_users",
    table="object_user",
    timestamps=("lastmodifieddate", "etlinserttime"),
    identifiers=("userid__c", "exactidaccount__c"),
)

RECORD_TYPES = EntitySpec(
    name="snapshot_record_types",
    table="object_recordtype",
    timestamps=("lastmodifieddate", "etlinserttime", "systemmodstamp"),
    flags=("isactive",),
)

CONTACTS = EntitySpec(
    name="snapshot_contacts",
    table="object_contact",
    timestamps=(
        "lastmodifieddate", "etlinserttime", "createddate", "lastactivitydate", "lastcurequestdate",
        "lastcuupdatedate", "lastvieweddate", "startdate__c", "enddate__c",
    ),
    flags=("isdeleted", "isemailbounced"),
    identifiers=("userid__c", "exact_id__c"),
)

TOPICS = EntitySpec(
    name="snapshot_topics",
    table="object_topic",
    timestamps=("lastmodifieddate", "etlinserttime", "systemmodstamp", "createddate"),
    integers=("talkingabout",),
)

TOPIC_ASSIGNMENTS = EntitySpec(
    name="snapshot_topic_assignments",
    table="object_topicassignment",
    timestamps=("lastmodifieddate", "etlinserttime", "systemmodstamp", "createddate"),
    flags=("isdeleted",),
)

ARTICLE_VERSIONS = EntitySpec(
    name="snapshot_article_versions",
    table="object_knowledgearticleversion",
    timestamps=(
        "lastmodifieddate", "etlinserttime", "articlecreateddate", "createddate",
        "firstpublisheddate", "lastpublisheddate",
    ),
    flags=("islatestversion",),
    integers=("versionnumber",),
    longs=("viewcount__c",),
    doubles=("averagerating__c",),
    dates=("nextreviewdate__c",),
)

SURVEYS = EntitySpec(
    name="snapshot_surveys",
    table="object_survey",
    timestamps=("lastmodifieddate", "etlinserttime", "lastactivitydate", "createddate"),
    integers=(
        "answer_1__c", "answer_2__c", "answer_3__c", "answer_4__c", "answer_5__c", "answer_6__c",
        "answer_7__c", "new_answer_1__c", "new_answer_4__c",
    ),
    floats=(
        "average_a1_a4__c", "average_a4_7__c", "converted_answer_1__c", "converted_answer_2__c",
        "converted_answer_3__c", "converted_answer_4__c", "converted_answer_5__c",
        "converted_answer_6__c", "converted_answer_7__c", "new_converted_answer_1__c",
        "new_converted_answer_4__c",
    ),
    flags=("detractor__c", "isdeleted", "promoter__c"),
)

WEB_ACTIVITY = EntitySpec(
    name="snapshot_web_activity",
    table="object_webactivity",
    timestamps=("createddate", "lastmodifieddate", "lastreferenceddate", "lastvieweddate", "etlinserttime"),
    flags=("isdeleted", "isprobablyaccountant__c"),
    identifiers=("id",),
    trim_all=True,
)

# Every object the scheduled refresh publishes, in publication order.
CRM_ENTITIES = (
    CASES, ACCOUNTS, CASE_COMMENTS, USERS, RECORD_TYPES, CONTACTS,
    TOPICS, TOPIC_ASSIGNMENTS, SURVEYS, WEB_ACTIVITY,
)

ALL_ENTITIES = CRM_ENTITIES + (ARTICLE_VERSIONS,)
