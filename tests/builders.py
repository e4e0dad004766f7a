"""Small hand-built source rows in the delivered all-text layout."""

from __future__ import annotations

from paddock.sources.schemas import SCHEMAS


def rows(spark, table: str, records: list[dict]):
    """A DataFrame of ``table``'s declared schema; unnamed columns are NULL."""
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def race(year="2020", md="0105", venue="05", number="01", **kw) -> dict:
    base = {
        "kaisai_nen": year,
        "kaisai_tsukihi": md,
        "keibajo_code": venue,
        "race_bango": number,
        "data_kubun": "7",
        "kyori": "1400",
        "track_code": "11",
        "babajotai_code_shiba": "1",
        "babajotai_code_dirt": "2",
        "shusso_tosu": "08",
    }
    base.update(kw)
    return base


def run(horse, umaban, year="2020", md="0105", venue="05", number="01", **kw) -> dict:
    base = {
        "kaisai_nen": year,
        "kaisai_tsukihi": md,
        "keibajo_code": venue,
        "race_bango": number,
        "umaban": umaban,
        "ketto_toroku_bango": horse,
        "bamei": horse,
        "kishu_code": "00001",
        "kishumei_ryakusho": "J1",
        "data_kubun": "7",
        "data_sakusei_nengappi": "20200110",
    }
    base.update(kw)
    return base
