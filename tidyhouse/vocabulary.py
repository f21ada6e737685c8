"""Words and patterns of the tracker, wiki, code host and chat bot that results must match exactly.

They are kept together here; the jobs import them. Texts a site may change
(reminders, ticket details, URLs, templates) are run settings instead
(``tidyhouse.settings.RunSettings``).
"""

# Name prefix of archived projects (case matters), and the rename an archival applies.
ARCHIVED_PREFIX = "[Archived]"
ARCHIVED_NAME_PREFIX = "[Archived] - "

# Wiki space status of archived spaces.
ARCHIVED_STATUS = "ARCHIVED"

# Audit-log summary of a project's creation.
PROJECT_CREATED = "Project created"

# Wiki permission type that makes a user a space admin.
ADMIN_PERMISSION = "SETSPACEPERMISSIONS"

# Directory attribute holding the last login time, in epoch milliseconds.
LOGIN_ATTRIBUTE = "lastAuthenticationTimestamp"

# Endings of archive ticket summaries: "<project name> Project Archive", "<space name> Space Archive".
PROJECT_SUFFIX = " Project Archive"
SPACE_SUFFIX = " Space Archive"

# A reminder comment naming the person it waits on: "Please, provide an update [~<name>]".
REMINDER_PATTERN = r"^Please, provide an update \[~([^\]]+)\]\z"

# The tracker's status categories.
STATUS_CATEGORIES = ("new", "indeterminate", "done")

# Tracker groups whose members hold a software seat and a service-desk seat.
TRACKER_SEAT_GROUPS = ("tracker-software-users", "tracker-desk-agents")

# Words of the chat bot's routes, tested in this order; the first matching
# prefix wins and anything else gets the help text.
CHAT_ROUTES = (
    ("bitbucket license", "codehost"),
    ("jira license", "tracker"),
    ("confluence license", "wiki"),
    ("license", "all"),
    ("expiration date", "expiry"),
)

# Seat-count message texts, by product; the count follows the text.
SEAT_TEXTS = (
    ("codehost", "Count of Bitbucket licenses: "),
    ("tracker-desk", "Count of Jira-Service Desk licenses: "),
    ("tracker-software", "Count of Jira Software licenses: "),
    ("wiki", "Count of Confluence licenses: "),
)

# The combined seat-count answer: wiki, tracker software and code-host counts, in this order.
COMBINED_SEAT_TEXTS = (
    "Count of Confluence licenses: ",
    "\n Count of Jira licenses: ",
    "\n Count of Bitbucket licenses: ",
)

# The bot's answer to anything it does not understand; {routes} is the tuple of route words.
HELP_TEXT = "Not sure what you mean. Try *{routes}*."
