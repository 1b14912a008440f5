"""Default run parameters of the packaged jobs.

Every job takes these as arguments; the defaults describe one reporting run
(a day in March 2025 with the March payroll just submitted) so the packaged
jobs are reproducible.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 3, 14)
# Census dates compared by the change log.
CENSUS_OLD_DATE = dt.date(2024, 9, 30)
CENSUS_NEW_DATE = AS_OF
# Employer names the census lists.
EMPLOYERS = ("Halvercombe Systems Ltd", "Halvercombe Systems Ireland Ltd")
LANG = "US"
# Pay periods a journal run is bound to.
PERIOD_NAMES = ("3 2025 GB Monthly", "3 2025 IE Monthly")
# When the journals of those periods were posted.
POSTINGS = tuple((name, dt.datetime(2025, 4, 1)) for name in PERIOD_NAMES)
# Benefit item codes live under this lookup type (the space is part of the name);
# benefit groups are named after the code with this prefix.
BENEFIT_ITEM_TYPE = "BENEFIT_ ITEM_CODES"
BENEFIT_GROUP_PREFIX = "Benefit_"
# Month range of trend and headcount reports (first days of months).
MONTH_FROM = dt.date(2024, 1, 1)
MONTH_TO = dt.date(2025, 12, 1)
# Earlier snapshot date of the person extract comparisons.
EXTRACT_BASELINE_DATE = dt.date(2024, 12, 31)
RUN_TS = dt.datetime(2025, 3, 14, 6, 30, 0)
