"""Serialization formats shared with external systems."""

from typing import NamedTuple

from warmtrail.functions.layout import Layout


class CellMapping(NamedTuple):
    """Maps a table column to the wide-column cell that stores it."""

    family: str
    qualifier: str
    column: str


# The three cells that make up a client in the store.
FICTIVE_CELL = CellMapping("navi", "isfictif", "is_fictive")
VALID_CELL = CellMapping("navi", "isvalid", "is_valid")
HISTORY_CELL = CellMapping("navi", "visites", "history")
CLIENT_CELLS = (FICTIVE_CELL, VALID_CELL, HISTORY_CELL)

# Serialization format for visits and their views in the history cell.
STORED_VIEWS = Layout(
    {"page": "string", "category_id": "int", "freq": "int"},
    list_separator="\x04",
    field_separator="\x05",
)
STORED_VISITS = Layout(
    {
        "cookie": "string",
        "date": "string",
        "is_verified": "boolean",
        "views": STORED_VIEWS,
    },
    list_separator="\x02",
    field_separator="\x03",
)
STORED_DATE_FORMAT = "dd/MM/yyyy"

# The partner's serialization format for visits and their views.
PARTNER_VIEWS = Layout(
    {"page": "string", "freq": "int"}, list_separator="$", field_separator="*"
)
PARTNER_VISITS = Layout(
    {"date": "string", "cookie": "string", "views": PARTNER_VIEWS},
    list_separator="|",
    field_separator="^",
)

# Text interchange format for the hit log: one line per visit, with delays in seconds.
EXCHANGED_HITS = Layout(
    {
        "hit_id": "bigint",
        "hit_time": "timestamp",
        "page": "string",
        "delay": "decimal(18,6)",
    },
    list_separator="||",
    field_separator="**",
)
EXCHANGED_VISITS = Layout(
    {
        "visit_date": "date",
        "client_id": "string",
        "cookie": "string",
        "hits": EXCHANGED_HITS,
    },
    list_separator="\n",
    field_separator="^^",
)

# Placeholder client id that the site assigns to visitors who are not signed in.
CATCH_ALL_CLIENT = "0000000000"
