"""Grouping and join keys shared across jobs."""

# Location codes are not unique across facilities, so a location needs a composite key.
LOCATION_KEYS = ["facility_id", "sys_loc_code"]

# Identifies an analyte and fraction at site level.
SITE_ANALYTE_KEYS = ["facility_id", "cas_rn", "match_fraction"]

# Identifies the time series of an analyte and fraction at one location.
SERIES_KEYS = ["facility_id", "sys_loc_code", "cas_rn", "match_fraction"]

# Join keys for matching results to the members of a method group.
MEMBER_KEYS = ["analytic_method", "match_fraction", "cas_rn"]
