"""Business rules of the hiring mart, kept in one place.

Every value here is a default; the operators take them as parameters so a
team can change a rule without touching the code that applies it.
"""

from __future__ import annotations

# An application counts as a hire when both scores reach this value.
HIRED_THRESHOLD = 7

# Lower-case country spellings and the standard name each one stands for.
COUNTRY_ALIASES = {
    "usa": "United States",
    "us": "United States",
    "u.s.a.": "United States",
    "united states of america": "United States",
    "ee.uu.": "United States",
    "uk": "United Kingdom",
    "u.k.": "United Kingdom",
    "brasil": "Brazil",
}

# Countries of the focus report, exactly as stored in the country dimension.
FOCUS_COUNTRIES = ("United States", "Brazil", "Colombia", "Ecuador")

# Texts that mean "no value" once stripped (case as listed), besides the empty text.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A", "#NA",
)

# How a missing free-text value is stored in the mart, and how the country shows it.
MISSING_TEXT = "nan"
MISSING_COUNTRY = "Nan"

# Staging experience bands: right-closed bins (-1, 2], (2, 5], (5, 10], (10, 1000000].
YOE_BIN_EDGES = (-1, 2, 5, 10, 1_000_000)
YOE_BAND_LABELS = ("0-2", "3-5", "6-10", "11+")

# Chart labels of the stored outcome.
HIRED_LABEL = "Hired"
NOT_HIRED_LABEL = "Not hired"

# Lines whose application date is more than this many days before arrival are late.
MAX_LAG_DAYS = 180

# The raw text columns of one application line, in file order.
RAW_TEXT_COLUMNS = (
    "first_name", "last_name", "email", "application_date", "country", "yoe",
    "seniority", "technology", "code_challenge_score", "technical_interview_score",
)

# The free-text columns that are stripped and stored as text.
FREE_TEXT_COLUMNS = ("first_name", "last_name", "email", "country", "seniority", "technology")

# Header of a delivered application file, as written by the source system.
CSV_HEADER = (
    "First Name", "Last Name", "Email", "Application Date", "Country", "YOE",
    "Seniority", "Technology", "Code Challenge Score", "Technical Interview Score",
)

# The load order of application lines.
LOAD_ORDER = ("received_at", "source_file", "line_no")
