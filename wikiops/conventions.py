"""Wiki-specific names and codes for pages, users and review queues."""

from datetime import UTC, date, datetime, time

# Namespace IDs and their title prefixes.
MAIN = 0
TALK = 1
USER = 2
USER_TALK = 3
PROJECT = 4
FILE = 6
TEMPLATE = 10
CATEGORY = 14
DRAFT = 118
NAMESPACE_PREFIXES = {
    MAIN: "",
    TALK: "Talk:",
    USER: "User:",
    USER_TALK: "User talk:",
    PROJECT: "Project:",
    FILE: "File:",
    TEMPLATE: "Template:",
    CATEGORY: "Category:",
    DRAFT: "Draft:",
}

# Status codes in the new page review queue.
UNREVIEWED = 0
REVIEWED = 1
PATROLLED = 2
AUTOPATROLLED = 3

# Tracking categories that jobs use to select pages.
CONTAINER_CATEGORIES = "Container_categories"
DISAMBIGUATION_CATEGORIES = "Disambiguation_categories"
ORPHANS = "All_orphaned_articles"
BROKEN_STUB_TEMPLATES = "Stub_message_templates_needing_attention"
CATEGORIZED_DRAFTS = "AfC_submissions_with_categories"

# Project pages that the jobs read or maintain.
NOTICEBOARD = "Dispute_resolution_noticeboard"
SANDBOX = "Graffiti_wall"
SANDBOX_BASELINE = "{{Graffiti wall header}}"
TRUSTED_LIST_PAGE = "New_pages_patrol/Redirect_autopatrol_list"

# Title prefixes for published reports and audit logs.
REPORT_PAGE_PREFIX = "Project:Database reports/"
LOG_PAGE_PREFIX = "User:Maintenance bot/"

# A user subscribes to reminders with this template and lists them on this subpage.
REMINDER_TEMPLATE = "PleaseRemindMe"
SCHEDULE_SUBPAGE = "/RemindMe.json"
REMINDER_HOUR_UTC = 12

# Local groups that grant autopatrol, and the global group that grants it as a side effect.
AUTOPATROL_GROUPS = ("autoreviewer", "sysop")
GLOBAL_ROLLBACKERS = "global-rollbacker"

# Local user group for bot accounts.
BOT_GROUP = "bot"

# Default run date for date-dependent jobs. Jobs never read the system clock, which keeps reruns
# deterministic; the CLI passes the current UTC date.
DEFAULT_RUN_DATE = date(2024, 1, 15)


def daily_run_time(day: date) -> datetime:
    """Return the UTC timestamp at which the daily jobs run on `day`."""
    return datetime.combine(day, time(REMINDER_HOUR_UTC), UTC)
