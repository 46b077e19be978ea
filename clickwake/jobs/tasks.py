"""Task names that identify jobs in a journal."""

LOAD = "load"
APPEND = "append"
LOAD_IF_ABSENT = "load_if_absent"
RELOAD_DAYS = "reload_days"
LOAD_MISSING_ROWS = "load_missing_rows"
VALIDATE = "validate"
RESUME = "resume"
REPAIR = "repair"
STORED_SEARCH = "scan"
RAW_SEARCH = "raw_search"
TRAFFIC_REPORT = "traffic_report"
USER_REPORT = "user_report"
RANK_REPORT = "rank_report"
EXPORT = "export json"
PUBLISH = "publish"

# A resumable load also journals each of its files as a task: "load file 2024-03-17/a.log".
LOAD_FILE = "load file "

# Script commands run in batches, so each command's id is appended to its task name: "scan #12".
COMMAND_ID_SEPARATOR = " #"
