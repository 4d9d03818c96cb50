"""Explicit schemas. Schema inference requires an extra pass and turns ``007`` into ``7``."""

CONTENT_LOG = (
    "record_id bigint, log_date date, "
    "_source struct<contract: string, app_name: string, total_duration: bigint, device: string>"
)
CONTENT_LINES = "line_id bigint, file_name string, line_text string"
SEARCH_LOG = (
    "event_id bigint, log_date date, searched_at timestamp_ntz, "
    "user_id string, keyword string, platform string"
)
GENRE_DICTIONARY = "keyword string, genre string"
CLASSIFIER_REPLIES = "request_id bigint, requested_at timestamp_ntz, keywords array<string>, reply string"
KEYWORD_LABELS = (
    "label_id bigint, labelled_at timestamp_ntz, keyword string, genre string"
)
ACCOUNT_LINKS = "user_id string, contract string, linked_at timestamp_ntz"

# One line of a daily viewing file. The duration is a variant so that its JSON type can be checked.
VIEWING_LINE = (
    "_source struct<Contract: string, AppName: string, TotalDuration: variant>"
)

# One daily search entry. The date comes from the entry name rather than from a column.
SEARCH_ENTRY = "event_id bigint, searched_at timestamp_ntz, user_id string, keyword string, platform string"
