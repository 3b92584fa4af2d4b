"""Table and view names for the data models."""

STAGED = "stage_appointments"
FLAGGED = "flagged_appointments"
DATE_SPINE = "date_spine"
MART = "appointments_mart"
PATIENT_SUMMARY = "patient_summary"
CLINIC_SUMMARY = "clinic_summary"
LEAD_TIME_REPORT = "no_show_by_lead_time"

VIEWS = (STAGED, FLAGGED)
SUMMARIES = (PATIENT_SUMMARY, CLINIC_SUMMARY, LEAD_TIME_REPORT)
TABLES = (DATE_SPINE, MART, *SUMMARIES)

# Partition the mart by month so that monthly reports benefit from partition pruning.
MART_PARTITIONS = ("year", "month")
