"""Default state dimension, used when the input does not include one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.schemas import STATE
from rainledger.sources.tables import create_literal_df

# The archive's own state codes (not FIPS codes), with abbreviation and name.
STATES = """\
01 AL Alabama
02 AZ Arizona
03 AR Arkansas
04 CA California
05 CO Colorado
06 CT Connecticut
07 DE Delaware
08 FL Florida
09 GA Georgia
10 ID Idaho
11 IL Illinois
12 IN Indiana
13 IA Iowa
14 KS Kansas
15 KY Kentucky
16 LA Louisiana
17 ME Maine
18 MD Maryland
19 MA Massachusetts
20 MI Michigan
21 MN Minnesota
22 MS Mississippi
23 MO Missouri
24 MT Montana
25 NE Nebraska
26 NV Nevada
27 NH New Hampshire
28 NJ New Jersey
29 NM New Mexico
30 NY New York
31 NC North Carolina
32 ND North Dakota
33 OH Ohio
34 OK Oklahoma
35 OR Oregon
36 PA Pennsylvania
37 RI Rhode Island
38 SC South Carolina
39 SD South Dakota
40 TN Tennessee
41 TX Texas
42 UT Utah
43 VT Vermont
44 VA Virginia
45 WA Washington
46 WV West Virginia
47 WI Wisconsin
48 WY Wyoming
50 AK Alaska
51 HI Hawaii
66 PR Puerto Rico
67 VI Virgin Islands
91 XX Pacific Islands
"""


def build_standard_states(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark, [line.split(" ", 2) for line in STATES.splitlines()], STATE.schema
    )
