"""Column names, schemas and constants shared across the library.

An order passes three milestones: IO, then RE, then PS, when its line is active. The territory hierarchy is
region > branch > WOK > STO. Products fall into the segments IH and EZW, and targets are set for IH.
"""

MILESTONES = ("io", "re", "ps")
HIERARCHY_COLUMNS = ("branch", "wok", "sto")

COUNT_COLUMNS = (
    "ps",
    "io",
    "re",
    "ps_ih",
    "io_ih",
    "re_ih",
    "ps_ezw",
    "io_ezw",
    "re_ezw",
)
TARGET_COLUMNS = ("target_io", "target_re", "target_ps")

# Each daily target with its attainment (daily run rate) in percent.
TARGET_AND_DRR_COLUMNS = (
    "target_io",
    "drr_io",
    "target_re",
    "drr_re",
    "target_ps",
    "drr_ps",
)
MEASURE_COLUMNS = COUNT_COLUMNS + TARGET_AND_DRR_COLUMNS

HIERARCHY_SCHEMA = "branch string, wok string, sto string"
DATED_SCORECARD_SCHEMA = "business_date date, branch string, wok string, " + ", ".join(
    f"{name} double" if name.startswith("drr_") else f"{name} bigint"
    for name in MEASURE_COLUMNS
)

# Process states for cancelled and completed orders, and order types that modify or terminate a line.
CANCELLED = "CANCELLED"
COMPLETED = "COMPLETED"
CHANGE = "CHANGE"
TERMINATE = "TERMINATE"
