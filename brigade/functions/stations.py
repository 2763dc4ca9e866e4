"""Routing of menu items to kitchen stations by ordered keyword rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Station rules in priority order: the first station with a keyword found
# anywhere in the lower-cased item name wins (plain substring, no word
# boundaries).
STATION_RULES = (
    ("Bread Station", ("naan", "roti", "paratha", "chapati", "puree", "kulcha")),
    ("Rice Station", ("rice", "pilau", "biryani", "fried rice")),
    (
        "Hot Kitchen",
        (
            "curry", "masala", "korma", "balti", "madras", "vindaloo",
            "bhuna", "jalfrezi", "dupiaza", "dansak", "pathia", "saag",
        ),
    ),
    ("Grill Station", ("tikka", "kebab", "tandoori", "mixed grill", "grill")),
    ("Fryer", ("samosa", "pakora", "chips", "fried", "puri")),
    ("Drinks", ("coke", "lemonade", "water", "cobra", "beer", "bottle", "diet", "drink")),
    (
        "Condiments",
        ("sauce", "chutney", "pickle", "raitha", "raita", "salad", "papadum", "papadom", "mint"),
    ),
)

# Station for everything no rule matches, including a missing item name.
DEFAULT_STATION = "General Kitchen"

STATIONS = tuple(name for name, _ in STATION_RULES) + (DEFAULT_STATION,)


def _keyword_pattern(keywords) -> str:
    for k in keywords:
        if not all(ch.isalnum() or ch == " " for ch in k):
            raise ValueError(f"station keywords are plain words, got {k!r}")
    return "|".join(keywords)


def kitchen_station(item_name, rules=STATION_RULES, default=DEFAULT_STATION) -> Column:
    """Station of an item name as one CASE expression.

    A null name is read as the text 'none', which matches no rule.  Each
    rule is one regular-expression alternation of its keywords, evaluated in
    rule order.
    """
    c = F.col(item_name) if isinstance(item_name, str) else item_name
    name = F.lower(F.coalesce(c, F.lit("none")))
    expr = None
    for station, keywords in rules:
        cond = name.rlike(_keyword_pattern(keywords))
        expr = F.when(cond, F.lit(station)) if expr is None else expr.when(cond, F.lit(station))
    return expr.otherwise(F.lit(default))
