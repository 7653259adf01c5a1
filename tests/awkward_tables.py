"""Small, randomly generated test tables with a high density of edge cases.

Values are drawn from low-cardinality pools, so keys repeat and joins fan out. The pools include
nulls, empty and padded strings, non-ASCII characters, zero and negative IDs, and timestamps at,
just before and just after every boundary used by a job.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtide.sources.schemas import SCHEMAS

_MUTABLE_TABLES = "providers", "drugs", "lookups"
# Schemas for the source tables, their snapshots a month later, and the arrival time of each fact.
SAMPLE_SCHEMAS = {
    **SCHEMAS,
    **{f"{name}_later": SCHEMAS[name] for name in _MUTABLE_TABLES},
    "arrivals": """
        arrival_id bigint, request_id bigint, auth_key bigint, auth_activity_id bigint,
        arrived_at timestamp_ntz
    """,
}

_BOUNDARIES = [
    "1900-01-01 23:00:01",
    "2020-01-01 00:00:00",
    "2020-03-08 02:30:00",
    "2020-07-01 00:00:00",
    "2020-12-02 00:00:00",
    "2020-12-25 00:00:00",
    "2020-12-29 00:00:00",
    "2020-12-31 00:00:00",
    "2021-01-01 00:00:00",
    "2021-01-01 00:05:00",
    "2021-03-31 00:00:00",
    "2021-06-01 00:00:00",
    "2021-06-24 00:00:00",
    "2021-07-01 00:00:00",
]
TIMES = [datetime(1900, 1, 1)] + [
    datetime.fromisoformat(boundary) + timedelta(microseconds=offset)
    for boundary in _BOUNDARIES
    for offset in (-1, 0, 1)
]
DATES = [date(2019, 1, 1), date(2020, 12, 31), date(2021, 1, 1), date(2022, 1, 1)]
AMOUNTS = [
    Decimal(text)
    for text in ("-5.50", "0.00", "0.10", "0.20", "0.30", "30.00", "999.99")
]
NAMES = ["", "Ada", "ada", "Zoë", "￮", "😀", 'a "quoted"\nline']
PROVIDERS = ["P1", "P1", "P1", "P2", "P3", "p1", "P1 ", " P1", "Pé", "PÉ", ""]
CLINICIANS = ["C1", "C1", "C1", "C2", "C3", "C4", "C5", "c1", "C1 "]
PAYERS = ["Y1", "Y1", "Y2", "Y3", "y1"]
DRUGS = ["D1", "D1", "D2", "D2", "D3", "D4", "D5", "d1", "😀", "￮"]
DIAGNOSES = [
    "",
    "A00",
    "A05",
    "A09",
    "A09.9",
    "B20",
    "C85",
    "D12",
    "Z99",
    "a05",
    "É1",
    "😀",
]
DENIALS = ["N1", "N2", "N3", "n1"]
CODES = ["X1", "X2", "X3", "X4", "X5"]
REFS = ["", " ", "r1", *(f"R{number}" for number in range(60))]
CHANNELS = ["eRx", "eRx", "eRx", "Prior", "Prior", "Prior", "ERX"]

_LOOKUP_CODES = {
    "payer": PAYERS,
    "denial_reason": DENIALS,
    "diagnosis": DIAGNOSES,
    "diagnosis_range": DIAGNOSES,
    "report_drug": DRUGS,
    "area": [f"X{number}" for number in range(12)],
}
_PARENT_KINDS = {
    "province": "country",
    "city": "province",
    "area": "city",
    "provider_speciality": "category",
    "provider_group": "provider_group",
    "payer": "payer_type",
    "benefit": "payer",
    "client": "client_type",
}
_PLAIN_KINDS = (
    "authority language speciality department currency scientific generic atc".split()
)
_KINDS = sorted(
    {*_LOOKUP_CODES, *_PARENT_KINDS, *_PARENT_KINDS.values(), *_PLAIN_KINDS}
)
_ROWS_PER_KIND = 9


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all source tables to ``output_dir``. Requires an active Spark session."""
    write_tables(output_dir, _EdgeCaseTables(seed).tables())


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write the given rows as Parquet; omitted columns are null and omitted tables are empty."""
    for name, schema in SAMPLE_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        arrow_table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


class _EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        keys = self.ids(len(_KINDS) * _ROWS_PER_KIND)
        self.random.shuffle(keys)
        self.lookup_keys = {
            kind: keys[i :: len(_KINDS)] for i, kind in enumerate(_KINDS)
        }

    def ids(self, count: int) -> list[int]:
        return sorted(self.random.sample(range(-3, count + count // 4), count))

    def some(self, pool: Sequence, null_rate: float = 0.08) -> Callable:
        return lambda: (
            None if self.random.random() < null_rate else self.random.choice(pool)
        )

    def some_list(self, pool: Sequence) -> Callable:
        lists = [
            [self.some(pool)() for _ in range(self.random.randrange(3))]
            for _ in range(20)
        ]
        return self.some(lists)

    def key_of(self, kind: str) -> Callable:
        return self.some(self.lookup_keys[kind] + self.lookup_keys["atc"][:1])

    def rows(self, id_column: str, ids: Sequence, **samplers: Callable) -> list[dict]:
        return [
            {id_column: id_, **{name: sample() for name, sample in samplers.items()}}
            for id_ in ids
        ]

    def repeated(self, pool: Sequence, count: int) -> list:
        return self.random.choices([*pool, 10**12], k=count)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def tables(self) -> dict[str, list[dict]]:
        provider_keys = self.ids(24)
        policy_keys = self.ids(8)
        clinician_keys = self.ids(14)
        tables = {
            "lookups": [row for kind in _KINDS for row in self.lookup_list(kind)],
            **self.masters(provider_keys, policy_keys, clinician_keys),
            "mappings": self.mappings(provider_keys, policy_keys, clinician_keys),
            **self.requests(policy_keys),
            **self.answers(),
            "report_lines": self.with_copies(self.report_lines()),
        }
        later_snapshots = {
            f"{name}_later": self.edited(tables[name]) for name in _MUTABLE_TABLES
        }
        return {**tables, **later_snapshots, "arrivals": self.arrivals(tables)}

    def edited(self, rows: list[dict]) -> list[dict]:
        """Simulate deletes, two-column updates with values from other rows, and one insert."""
        key_column, *columns = rows[0]

        def sample_updates() -> dict:
            update_columns = self.random.sample(
                [name for name in columns if name != "kind"], 2
            )
            return {name: self.random.choice(rows)[name] for name in update_columns}

        retained_rows = self.random.sample(rows, len(rows) * 4 // 5)
        updated_rows = [
            row | sample_updates() if i % 2 else row
            for i, row in enumerate(retained_rows)
        ]
        return [*updated_rows, rows[0] | {key_column: 10**6}]

    def arrivals(self, tables: dict[str, list[dict]]) -> list[dict]:
        """Generate zero or more arrivals per fact, at times uncorrelated with the fact IDs."""
        fact_tables = "requests", "authorizations", "authorization_activities"
        fact_keys = [
            dict([next(iter(row.items()))])
            for name in fact_tables
            for row in tables[name]
        ]
        times = [
            datetime(2021, 1, 1),
            datetime(2021, 6, 1, 10),
            datetime(2021, 6, 1, 10, 5),
        ]
        return [
            {
                "arrival_id": arrival_id,
                **fact_key,
                "arrived_at": self.random.choice(times),
            }
            for arrival_id, fact_key in enumerate(
                self.random.choices(fact_keys, k=2 * len(fact_keys))
            )
        ]

    def lookup_list(self, kind: str) -> list[dict]:
        sampled_from = self.some
        return self.rows(
            "lookup_key",
            self.lookup_keys[kind],
            kind=lambda: kind,
            code=sampled_from(_LOOKUP_CODES.get(kind, CODES)),
            code_end=sampled_from(DIAGNOSES),
            lookup_name=sampled_from(
                ["DHA", "DHA", "HAAD", "dha"] if kind == "authority" else NAMES
            ),
            parent_key=self.key_of(_PARENT_KINDS.get(kind, "country")),
            related_codes=self.some_list(CODES),
            email=sampled_from(NAMES),
            created_at=sampled_from(TIMES),
            updated_at=sampled_from(TIMES),
        )

    def masters(
        self, provider_keys: list, policy_keys: list, clinician_keys: list
    ) -> dict[str, list[dict]]:
        sampled_from, key_of = self.some, self.key_of
        return {
            "providers": self.rows(
                "provider_key",
                provider_keys,
                provider_licence=sampled_from(PROVIDERS),
                provider_name=sampled_from(NAMES, 0.3),
                facility_category=sampled_from(["Clinic", "Pharmacy"]),
                authority_key=key_of("authority"),
                parent_group_key=key_of("provider_group"),
                city_key=key_of("city"),
                area_key=key_of("area"),
                email=sampled_from(NAMES, 0.3),
                address=sampled_from(NAMES, 0.3),
                updated_at=sampled_from(TIMES),
            ),
            "clinicians": self.rows(
                "version_id",
                self.ids(70),
                clinician_key=sampled_from(clinician_keys, 0),
                clinician_licence=sampled_from(CLINICIANS),
                clinician_name=sampled_from(NAMES),
                speciality_key=sampled_from(self.lookup_keys["speciality"][:2]),
                category_key=key_of("category"),
                department_key=sampled_from(self.lookup_keys["department"][:1]),
                licence_status=sampled_from(
                    ["Active", "Active", "Active", "ACTIVE", "Active ", "Actıve"]
                ),
                active_from=sampled_from(DATES, 0.3),
                active_to=sampled_from(DATES, 0.3),
                updated_at=sampled_from(TIMES[:4] + TIMES[22:31]),
            ),
            "policies": self.rows(
                "policy_key",
                policy_keys,
                payer_key=key_of("payer"),
                currency_key=key_of("currency"),
                annual_limit=sampled_from(AMOUNTS),
            ),
            "drugs": self.rows(
                "drug_key",
                self.ids(14),
                drug_code=sampled_from(DRUGS),
                trade_name=sampled_from(NAMES),
                granular_unit=sampled_from([-3, 0, 1, 3, 30]),
                unit_price=sampled_from(AMOUNTS),
                scientific_codes=self.some_list(CODES),
                updated_at=sampled_from(TIMES),
            ),
        }

    def mappings(
        self, provider_keys: list, policy_keys: list, clinician_keys: list
    ) -> list[dict]:
        relationships = {
            "clinician_language": (clinician_keys, self.key_of("language")),
            "clinician_provider": (clinician_keys, self.some([*provider_keys, 10**12])),
            "provider_speciality": (provider_keys, self.key_of("provider_speciality")),
            "provider_group": (provider_keys, self.key_of("provider_group")),
            "policy_benefit": (policy_keys, self.key_of("benefit")),
        }
        sample_is_covered = self.some([True, False])
        return self.with_copies(
            [
                {
                    "from_key": from_key,
                    "kind": kind,
                    "to_key": sample_to_key(),
                    "is_covered": sample_is_covered(),
                }
                for kind, (from_keys, sample_to_key) in relationships.items()
                for from_key in self.repeated(from_keys, 30)
            ]
        )

    def requests(self, policy_keys: list) -> dict[str, list[dict]]:
        sampled_from = self.some
        request_ids = self.ids(300)
        diagnoses = self.rows(
            "request_id",
            self.repeated(request_ids, 600),
            diagnosis_code=sampled_from(DIAGNOSES),
            diagnosis_type=sampled_from(
                ["Principal", "Principal", "Secondary", "secondary", "Admitting"]
            ),
        )
        return {
            "requests": self.rows(
                "request_id",
                request_ids,
                channel=sampled_from(CHANNELS, 0),
                auth_ref=sampled_from(REFS),
                provider_licence=sampled_from(PROVIDERS),
                receiver_licence=sampled_from(PAYERS[:1]),
                payer_licence=sampled_from(PAYERS),
                clinician_licence=sampled_from(CLINICIANS),
                client_key=self.key_of("client"),
                member_id=sampled_from([1, 1, 1, 1, 2, 3, 2**40]),
                policy_key=sampled_from([*policy_keys, 10**12]),
                transaction_date=sampled_from(TIMES),
                created_on=sampled_from(TIMES),
                remarks=sampled_from([*NAMES, "\\ \t\r\n \x01 "], 0.5),
            ),
            "request_activities": self.rows(
                "activity_id",
                self.ids(900),
                request_id=sampled_from(
                    [*request_ids, *request_ids[:40] * 3, 10**12], 0
                ),
                activity_reference=sampled_from(["1", "2", "3"]),
                activity_code=sampled_from(DRUGS),
                activity_type=sampled_from(
                    ["Drug", "Drug", "Drug", "Drug", "drug", "Lab"]
                ),
                requested_qty=sampled_from(AMOUNTS),
                requested_amt=sampled_from(AMOUNTS + AMOUNTS[2:5] * 3),
            ),
            "request_diagnoses": self.with_copies(diagnoses),
        }

    def answers(self) -> dict[str, list[dict]]:
        sampled_from, auth_keys = self.some, self.ids(260)
        amount_columns = (
            "quantity",
            "net_amt",
            "list_amt",
            "patient_share",
            "payment_amt",
        )
        return {
            "authorizations": self.rows(
                "auth_key",
                auth_keys,
                channel=sampled_from(CHANNELS, 0),
                auth_ref=sampled_from(REFS),
                auth_sender=sampled_from(PAYERS),
                auth_receiver=sampled_from(PROVIDERS),
                auth_result=sampled_from(["Approved", "REJECTED"]),
                denial_code=sampled_from(DENIALS, 0.35),
                answered_on=sampled_from(TIMES),
                valid_from=sampled_from(TIMES),
                valid_to=sampled_from(TIMES),
            ),
            "authorization_activities": self.rows(
                "auth_activity_id",
                [id_ * 2**23 for id_ in self.ids(600)],
                auth_key=sampled_from([*auth_keys, 10**12], 0),
                activity_reference=sampled_from(["1", "2", "3"]),
                activity_code=sampled_from(DRUGS),
                line_denial_code=sampled_from(DENIALS, 0.6),
                **{column: sampled_from(AMOUNTS) for column in amount_columns},
            ),
        }

    def report_lines(self) -> list[dict]:
        sampled_from = self.some
        return self.rows(
            "line_source",
            self.random.choices(["eRx", "Prior", "Claim", "Claim", "PBM"], k=500),
            auth_ref=sampled_from([*REFS, *(f"L{number}" for number in range(90))]),
            line_date=sampled_from(TIMES),
            sender_licence=sampled_from(PROVIDERS),
            receiver_licence=sampled_from(PAYERS),
            provider_licence=sampled_from(PROVIDERS),
            client_key=self.key_of("client"),
            clinician_licence=sampled_from(CLINICIANS),
            diagnosis_code=sampled_from(DIAGNOSES),
            drug_code=sampled_from(DRUGS),
            quantity=sampled_from(AMOUNTS),
        )
