"""Declared schemas of the source tables.

The source database delivers every column as nullable text, numbers as
zero-padded digits. Declaring the schema (rather than inferring it) keeps
reads cheap and makes a changed delivery fail loudly instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

_RACE_KEY = ["kaisai_nen", "kaisai_tsukihi", "keibajo_code", "race_bango"]

# Races: one row per race.
RACE_COLUMNS = _RACE_KEY + [
    "data_kubun",
    "data_sakusei_nengappi",
    "kaisai_kai",
    "kaisai_nichime",
    "kyosomei_hondai",
    "grade_code",
    "juryo_shubetsu_code",
    "kyori",
    "track_code",
    "tenko_code",
    "babajotai_code_shiba",
    "babajotai_code_dirt",
    "hasso_jikoku",
    "toroku_tosu",
    "shusso_tosu",
]

# Runs: one row per horse per race. The revision feed has the same layout.
RUN_COLUMNS = _RACE_KEY + [
    "wakuban",
    "umaban",
    "ketto_toroku_bango",
    "bamei",
    "seibetsu_code",
    "barei",
    "futan_juryo",
    "bataiju",
    "zogen_fugo",
    "zogen_sa",
    "kishu_code",
    "kishumei_ryakusho",
    "chokyoshi_code",
    "chokyoshimei_ryakusho",
    "ijo_kubun_code",
    "kakutei_chakujun",
    "soha_time",
    "kohan_3f",
    "tansho_odds",
    "tansho_ninkijun",
    "corner_01_tsuka_juni",
    "corner_02_tsuka_juni",
    "corner_03_tsuka_juni",
    "corner_04_tsuka_juni",
    "data_kubun",
    "data_sakusei_nengappi",
]

# Pedigree: one row per horse; 01 = sire, 02 = dam, 03 = broodmare sire,
# a = registration id, b = name.
PEDIGREE_COLUMNS = [
    "ketto_toroku_bango",
    "bamei",
    "seinengappi",
    "seibetsu_code",
    "keiro_code",
    "ketto_joho_01a",
    "ketto_joho_01b",
    "ketto_joho_02a",
    "ketto_joho_02b",
    "ketto_joho_03a",
    "ketto_joho_03b",
    "data_sakusei_nengappi",
]

# Payout slots per bet type: win, place, bracket quinella, quinella,
# quinella place, exacta, trio, trifecta.
PAYOUT_SLOTS = [
    ("tansho", 3),
    ("fukusho", 5),
    ("wakuren", 3),
    ("umaren", 3),
    ("wide", 7),
    ("umatan", 3),
    ("sanrenfuku", 3),
    ("sanrentan", 3),
]
SLOT_COLUMNS = [f"haraimodoshi_{bet}_{n}" for bet, count in PAYOUT_SLOTS for n in range(1, count + 1)]

# Payouts: one row per race.
PAYOUT_COLUMNS = _RACE_KEY + ["data_kubun", "data_sakusei_nengappi"] + SLOT_COLUMNS


def _text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


SCHEMAS: dict[str, StructType] = {
    "jvd_ra": _text_schema(RACE_COLUMNS),
    "jvd_se": _text_schema(RUN_COLUMNS),
    "jvd_se_feed": _text_schema(RUN_COLUMNS),
    "jvd_um": _text_schema(PEDIGREE_COLUMNS),
    "jvd_hr": _text_schema(PAYOUT_COLUMNS),
}

# Tables stored partitioned by race year.
YEAR_PARTITIONED = {"jvd_ra", "jvd_se", "jvd_se_feed", "jvd_hr"}


def schema_of(table: str) -> StructType:
    try:
        return SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown source table {table!r}; expected one of {sorted(SCHEMAS)}") from None
