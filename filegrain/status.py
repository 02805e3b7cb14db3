"""Status values of the control tables and scan actions."""

# file_status
NEW = "NEW"
APPROVED = "APPROVED"
REJECTED = "REJECTED"
AUTO_REJECTED = "AUTO_REJECTED"
READY_FOR_UPLOAD = "READY_FOR_UPLOAD"
ARCHIVED = "ARCHIVED"
FAILED = "FAILED"

# approval_status
PENDING = "PENDING"
RENAME_REQUIRED = "RENAME_REQUIRED"

# rename_status
NOT_REQUIRED = "NOT_REQUIRED"
READY = "READY"
COMPLETED = "COMPLETED"

# ingestion_status
NOT_STARTED = "NOT_STARTED"
IN_PROGRESS = "IN_PROGRESS"

# folder_status
IN_REVIEW = "IN_REVIEW"

# scan actions, in the order the first applicable one wins
SKIPPED_INFLIGHT = "SKIPPED_INFLIGHT"
SKIPPED_EXTENSION = "SKIPPED_EXTENSION"
SKIPPED_EXCLUDED = "SKIPPED_EXCLUDED"
SKIPPED_OLD = "SKIPPED_OLD"
ERROR_READ = "ERROR_READ"
SKIPPED_DUP = "SKIPPED_DUP"
SKIPPED_NONINPUT = "SKIPPED_NONINPUT"
SKIPPED_EXISTS = "SKIPPED_EXISTS"
WOULD_COPY = "WOULD_COPY"
COPIED = "COPIED"

# file kinds
OUTPUT_CANDIDATE = "OUTPUT_CANDIDATE"
INPUT_CANDIDATE = "INPUT_CANDIDATE"
INPUT_MAYBE = "INPUT_MAYBE"
UNKNOWN = "UNKNOWN"

# validation messages, in the order the first failure wins
MSG_NOT_FOUND = "File not found."
MSG_EMPTY = "Empty file."
MSG_EXTENSION = "Unsupported extension."
MSG_NO_DATE = "Date pattern not found."
MSG_VALID = "VALID"

# activity types
HEADER = "HEADER"
FOLDER = "FOLDER"
AUTO_REJECT = "AUTO_REJECT"
ERROR = "ERROR"
APPROVAL = "APPROVAL"
REJECTION = "REJECTION"
RENAME_REQUEST = "RENAME_REQUEST"
RENAME = "RENAME"
UPLOAD = "UPLOAD"
SUCCESS = "SUCCESS"

REVIEW_PROCESS = "FILE_REVIEW"
DEFAULT_FOLDER_REJECT_REASON = "Bulk rejected by SME"
DEFAULT_FILE_REJECT_REASON = "Rejected by SME"
