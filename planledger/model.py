"""The domain model shared by all jobs: levels, settings, sheet columns and keys."""

from dataclasses import dataclass
from datetime import datetime

# Levels of the settings hierarchy, as (id, name, spreadsheet label).
ENTITY_TYPES = [
    (1, "client", "Client"),
    (2, "plan", "Plan"),
    (3, "employer", "Employer"),
    (4, "employer_group", "Employer Group"),
    (5, "treatment_client", "Client Treatment"),
    (6, "treatment_plan", "Plan Treatment"),
    (7, "treatment_employer", "Employer Treatment"),
    (8, "treatment_employer_group", "Employer Group Treatment"),
    (9, "default", "Default"),
]
LEVEL_NAMES = {level: name for level, name, _ in ENTITY_TYPES}

# The four levels at which settings can be stored.
CLIENT = 1
PLAN = 2
CLIENT_TREATMENT = 5
PLAN_TREATMENT = 6
LEVELS = [CLIENT, PLAN, CLIENT_TREATMENT, PLAN_TREATMENT]
CLIENT_LEVELS = [CLIENT, CLIENT_TREATMENT]
PLAN_LEVELS = [PLAN, PLAN_TREATMENT]
TREATMENT_LEVELS = [CLIENT_TREATMENT, PLAN_TREATMENT]
SHEET_LEVEL_NAMES = {level: name for level, _, name in ENTITY_TYPES if level in LEVELS}

# Change operations, as (id, name).
CHANGE_OPERATIONS = [(1, "update"), (2, "insert"), (3, "delete")]

# The settings that determine an entity's incentive type, and the fixed rewards by tier number.
DYNAMIC_PARAMETERS = [
    "minimum_incentive_amount",
    "maximum_incentive_amount",
    "percentage_of_savings",
]
INCENTIVE_SETTINGS = ["show_incentives", "provider_type", *DYNAMIC_PARAMETERS]
TIER_NAMES = {1: "static_tier_1", 2: "static_tier_2", 3: "static_tier_3"}
TIER_SETTINGS = list(TIER_NAMES.values())

# Incentive types. CTO shows no reward, Static pays tier amounts, Dynamic pays a share of savings.
INCONSISTENT, CTO, STATIC, DYNAMIC = 0, 1, 2, 3
INCENTIVE_TYPE_NAMES = {CTO: "CTO", STATIC: "Static", DYNAMIC: "Dynamic"}

# The headers that every spreadsheet must have.
REQUIRED_HEADERS = [
    "Hierarchy",
    "Client Name",
    "Plan Name",
    "Treatment Category",
    "Treatment Code",
    "Treatment Name",
    "DI Savings",
    "DI Max Incentive",
    "DI Min Incentive",
    "Static Tier 1",
    "Static Tier 2",
    "Static Tier 3",
    "Incentive Type",
    "Modify Type",
    "Ticket",
    "Note",
]
CELL_TO_HEADER = {
    header.lower().replace(" ", "_"): header for header in REQUIRED_HEADERS
}
CELLS = list(CELL_TO_HEADER)

# Maps the sheet cells that hold dynamic reward parameters to their setting names.
DYNAMIC_CELL_TO_SETTING = {
    "di_savings": "percentage_of_savings",
    "di_max_incentive": "maximum_incentive_amount",
    "di_min_incentive": "minimum_incentive_amount",
}

# Builds with inherited old values store these sentinels instead of nulls and set an import type.
NO_VALUE = "NO_VALUE"
NO_PROCEDURE = -1
SHEET_IMPORT_TYPE = "Incentives Template"

NON_PRODUCTION_ENVIRONMENTS = ["QA", "UAT", "SIM"]
PRODUCTION = "PRD"
UNKNOWN_ENVIRONMENT = "UNKN"

# An entity is a client or plan, optionally scoped to a procedure; a target is one of its settings.
ENTITY_KEY = ["entity_type", "entity_id", "procedure_id"]
TARGET_KEY = [*ENTITY_KEY, "setting_name"]


@dataclass(frozen=True)
class Run:
    """The user, time and environment of a run. Populates audit columns so reruns are repeatable."""

    user: str
    time: datetime
    environment: str = UNKNOWN_ENVIRONMENT


# Used when a named job is called without a context. Fixed values keep dry runs repeatable.
DEFAULT_RUN_CONTEXT = Run("deployer", datetime(2025, 1, 1))
