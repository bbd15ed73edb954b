"""Small random tables with many nulls, duplicates, orphaned foreign keys and malformed cells.

All names and malformed strings are synthetic. IDs are drawn from narrow ranges so that
client and plan IDs overlap and many rows share a target key.
"""

import random
from datetime import datetime, timedelta

from planledger.model import CELLS, CELL_TO_HEADER, REQUIRED_HEADERS
from tests.support.tables import SETTINGS

_CLIENT_NAMES = ["Acme", "ACME ", "Étoile Santé", "Birch", " Birch", "Cedar", "", None]
_PLAN_NAMES = ["Gold", "gold  ", "Silver", "Bronze", "Über", "", None]
_CODES = [
    "00421",
    "900421",
    "00421 ",
    "12345",
    "7001",
    "123456",
    "55",
    "0",
    "J0585",
    " 12345",
    "",
]
_PROCEDURES = [900421, 900421, 912345, 7001, 123456, 55, 0, 54321]
_TICKETS = ["T-1", "t-1 ", "T-2", "T-3", " T-3", "T-4; T-5", "", None]
_AMOUNTS = [
    "10",
    "10.00",
    " 10.004 ",
    "12.345",
    "+25",
    ".5",
    "5.",
    "0",
    "-0",
    "100",
    "2500",
]
_INVALID_AMOUNTS = [
    "-0.001",
    "-3",
    "$5",
    "1,000",
    "1e3",
    "",
    ".",
    "5\n",
    "\t5",
    "٣",
    "NO_VALUE",
]
_BOUNDARY_AMOUNTS = [
    "2147483647",
    "2147483648",
    "999999999999999.995",
    "1000000000000000",
]
_PARAMETERS = [*["25", "50", "50.00", "49.995", "-7"] * 3, "0", "0.4", "40000", "n/a"]
_VALUES_BY_SETTING_ID = {
    47: [*["true", "TRUE", "false", "False "] * 4, "false x", "yes", ""],
    58: ["Welcome", "WELCOME ", "Welcome\u00a0", "NULL", "no_value", "NO_VALUE"],
    67: [
        *["standard", "Standard ", "dynamic", "dynamic"] * 3,
        "standard    plus",
        "other",
    ],
    **dict.fromkeys((68, 69, 70), _PARAMETERS),
}


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _RowGenerator(random.Random(seed))
    clients = generator.rows(
        7,
        lambda: (
            generator.pick(_CLIENT_NAMES),
            generator.flag(),
            generator.pick(["K1", None]),
        ),
    )
    clients[0] = (1, "Acme", True, "K0")
    plans = generator.rows(14, generator.plan)
    plans[0] = (1, 1, "Gold", True)
    sheets = generator.rows(30, generator.sheet)
    return {
        "treatment_codes": [
            (code, f"Treatment {code}", generator.pick(["SCAN", "SCOPE", None]))
            for code in ("00421", "900421", "12345", "7001", "123456", "J0585")
        ],
        "setting_definitions": SETTINGS,
        "client_accounts": clients,
        "benefit_plans": plans,
        "covered_treatments": [
            (
                generator.entity(),
                generator.pick([5, 5, 6, 6, 7]),
                generator.code(),
                generator.flag(),
            )
            for _ in range(70)
        ],
        "setting_values": generator.rows(400, generator.setting_value),
        "incentive_tiers": generator.rows(45, generator.tier),
        "incentive_amounts": generator.rows(200, generator.amount),
        "import_sheets": sheets,
        "import_rows": generator.rows(350, lambda: generator.sheet_row(sheets)),
        "builds": generator.rows(70, generator.build),
        "build_details": generator.rows(600, generator.detail),
    }


class _RowGenerator:
    def __init__(self, source: random.Random):
        self.source = source
        self.pick = source.choice

    def rows(self, count, row_factory):
        return [(row_id, *row_factory()) for row_id in range(1, count + 1)]

    def mostly(self, common_values, rare_values, rare_probability=0.15):
        return self.pick(
            rare_values if self.source.random() < rare_probability else common_values
        )

    def flag(self):
        return self.mostly([True], [False, None], 0.25)

    def entity(self):
        return self.mostly(range(1, 16), [1], 0.35)

    def code(self):
        return self.mostly(_CODES, [None, "1234567890123456789", "12345\n"], 0.1)

    def level(self):
        return self.mostly([1, 2, 5, 6, 6], [0, 3, 7, 9, 12], 0.06)

    def time(self):
        offset = self.pick([timedelta(0), timedelta(hours=7, microseconds=500_001)])
        return (
            datetime(2024, 1, 1) + timedelta(days=20) * self.pick(range(-3, 4)) + offset
        )

    def time_or_null(self):
        return self.mostly([self.time()], [None])

    def plan(self):
        return (
            self.mostly([1, 1, 2, 3, 4, 5, 6], [None, 99]),
            self.pick(_PLAN_NAMES),
            self.flag(),
        )

    def setting_value(self):
        setting_id = self.mostly(list(_VALUES_BY_SETTING_ID), [6, 101, 999], 0.06)
        value = self.mostly(_VALUES_BY_SETTING_ID.get(setting_id, ["1"]), [None])
        audit_fields = self.time_or_null(), self.pick(_TICKETS)
        return (
            self.level(),
            self.entity(),
            self.code(),
            setting_id,
            value,
            *audit_fields,
        )

    def tier(self):
        plan_id = self.mostly(range(1, 16), [1, 1, None], 0.2)
        return plan_id, self.mostly([1, 1, 2, 3], [4, None], 0.1), self.flag()

    def amount(self):
        ticket_history = self.pick(
            [None, "", "T-1", "t-1; T-2;T-1 ; ;", "T-3; Ü-9", ";"]
        )
        return (
            self.mostly(range(1, 46), [None, 999], 0.05),
            self.mostly(_PROCEDURES[:4], [None, -1, 55], 0.1),
            self.mostly(["10.00", "12.35", "25.00", "100.00"], [None, "0.00", "-3.00"]),
            None,
            self.flag(),
            self.time_or_null(),
            "analyst",
            self.time_or_null(),
            self.pick(["analyst", None]),
            ticket_history,
        )

    def sheet(self):
        header_variants = [
            REQUIRED_HEADERS[::-1],
            [header.upper() + " " for header in REQUIRED_HEADERS],
            [
                *REQUIRED_HEADERS,
                None,
                "NOTE",
                "Région",
                "région ",
                "",
                'Two\nlines, "quoted"',
            ],
            [header.replace("Plan Name", " Plan Name") for header in REQUIRED_HEADERS],
            [],
        ]
        headers = self.mostly([REQUIRED_HEADERS], header_variants, 0.5)
        name = self.pick(["Spring rates", " x", "  ", "", "\t", None])
        ticket = self.pick(_TICKETS)
        submitter = self.pick(["ana", None])
        return "A sheet", headers, name, ticket, None, submitter, self.time()

    def sheet_row(self, sheets):
        sheet_id = self.mostly(range(1, 29), [1, 1, 99], 0.2)
        incentive_type = self.pick(["Dynamic", "static ", "STATIC", "CTO"])
        hierarchy = self.pick(
            ["Client", "plan ", "Client Treatment", *["Plan Treatment"] * 3]
        )
        cells = dict.fromkeys(CELLS) | {
            "hierarchy": hierarchy,
            "client_name": self.pick(["Acme", "acme "]),
            "plan_name": self.pick(["Gold", "GOLD"]) if "lan" in hierarchy else None,
            "treatment_code": (
                self.pick([*_CODES[:5], "j0585"]) if "Treat" in hierarchy else None
            ),
            "incentive_type": incentive_type,
            "modify_type": self.pick(["update", "Insert ", "DELETE"]),
            "ticket": self.pick(_TICKETS[:-1]),
            "note": self.pick([None, "", ' a, "b"\\\r\nc ', "✔"]),
        }
        if incentive_type == "Dynamic":
            cells["di_savings"] = self.pick(["25", "050", " +50 "])
            limits = self.pick([("50", "0"), ("25 ", "7")])
            cells["di_max_incentive"], cells["di_min_incentive"] = limits
        elif incentive_type != "CTO":
            cells["static_tier_1"] = self.pick(_AMOUNTS)
            cells["static_tier_2"] = self.mostly(_AMOUNTS, [None], 0.5)
        if sheet_id % 2:
            self.spoil(cells)
        if sheet_id <= len(sheets):
            sheet_headers = {
                header.rstrip(" ").lower()
                for header in sheets[sheet_id - 1][2]
                if header
            }
            cells |= {
                cell: None
                for cell in CELLS
                if CELL_TO_HEADER[cell].lower() not in sheet_headers
            }
        return sheet_id, *cells.values(), self.time()

    def spoil(self, cells):
        fuzz_values = {
            "hierarchy": ["Employer", " Plan", "Plan", "Client", ""],
            "client_name": [
                *_CLIENT_NAMES,
                "ÉTOILE SANTÉ",
                "Etoile Sante",
                "Acne",
                "Acme\u00a0",
            ],
            "plan_name": [*_PLAN_NAMES, "Platinum"],
            "treatment_code": _CODES,
            "incentive_type": ["Other", "", "CTO", "Dynamic"],
            "modify_type": ["upsert", ""],
            "ticket": [],
            **dict.fromkeys(
                CELLS[6:12], _AMOUNTS + _INVALID_AMOUNTS + _BOUNDARY_AMOUNTS
            ),
        }
        candidates = [*fuzz_values, "client_name", "plan_name"]
        for cell in self.source.choices(candidates, k=self.pick([1, 2, 4])):
            cells[cell] = self.pick([*fuzz_values[cell], None])

    def build(self):
        deployed, rolled_back = self.pick(
            [(True, False), (False, False)] * 3 + [(False, True), (True, True)]
        )
        return (
            "A build",
            deployed,
            self.time_or_null() if deployed or rolled_back else None,
            self.time() if rolled_back else None,
            self.mostly([None], _TICKETS, 0.7),
            self.pick([None, "Incentives Template"]),
            self.pick(["PRD", "PRD", "QA", "UAT", "SIM", "prd", "UNKN", None]),
            self.time(),
            self.pick(["ana", "ben"]),
            None,
            self.pick([True, True, False, None]),
        )

    def detail(self):
        is_tier = self.source.random() < 0.45
        setting_id = self.mostly(
            [6, 6, 7, 8] if is_tier else list(_VALUES_BY_SETTING_ID), [101, 999], 0.04
        )

        def random_value():
            candidates = _VALUES_BY_SETTING_ID.get(setting_id) or [
                self.mostly(_AMOUNTS, _INVALID_AMOUNTS + _BOUNDARY_AMOUNTS, 0.08)
            ]
            return self.mostly(candidates, [None, "NO_VALUE"], 0.3)

        return (
            self.mostly(range(1, 68), [2, 3, 4, 71, 999]),
            self.mostly([6], [2, 5], 0.05) if is_tier else self.level(),
            self.entity(),
            self.pick(["Gold", "GOLD ", None]),
            self.mostly(_PROCEDURES[:3], [*_PROCEDURES, None, -1, -5], 0.4),
            setting_id,
            random_value(),
            random_value(),
        )
