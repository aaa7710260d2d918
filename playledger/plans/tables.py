"""Definitions of all warehouse tables and views."""

from playledger.sources.warehouse import Table

BRONZE_SALES = Table(
    "bronze", "sales", "The sales chart as delivered, in millions of units"
)
REJECTED_LINES = Table(
    "bronze", "rejected_lines", "Lines of the chart that could not be read"
)
APPLIED_REVISIONS = Table(
    "bronze", "applied_revisions", "The correction in force for each listing"
)
APPLIED_RECORDS = Table(
    "bronze", "applied_records", "Records fetched since the last refresh"
)
FETCHED_GAMES = Table(
    "bronze", "fetched_games", "Game records of all good catalog responses"
)
FAILED_GAME_PAGES = Table(
    "bronze", "failed_game_pages", "Game requests that gave no records"
)
FETCHED_READINGS = Table(
    "bronze", "fetched_readings", "Readings of all good popularity responses"
)
FAILED_READING_PAGES = Table(
    "bronze", "failed_reading_pages", "Popularity requests that failed"
)
FETCHED_TYPES = Table("bronze", "fetched_types", "The popularity types as last fetched")
GAME_RECORDS = Table(
    "bronze", "game_records", "The newest version of every catalog record"
)
POPULARITY_SCORES = Table(
    "bronze", "popularity_scores", "Each game's first score of every type"
)
BRONZE_METADATA = Table(
    "bronze", "metadata", "Best catalog record and scores of each sold title"
)

SILVER_SALES = Table("silver", "sales", "Valid million sellers, in whole units")
SALES_RULE_METRICS = Table(
    "silver", "sales_rule_metrics", "Rows passed and failed per sales rule"
)
SALES_QUARANTINE = Table(
    "silver", "sales_quarantine", "Dropped sales rows, with their reasons"
)
SILVER_METADATA = Table(
    "silver", "metadata", "Checked release date, rating and scores per title"
)
PUBLISHER_HISTORY = Table(
    "silver", "publisher_history", "Who published each listing, and when"
)

DIM_DATE = Table("gold", "dim_date", "Every day from the first release to the last")
DIM_PLATFORM = Table(
    "gold", "dim_platform", "Platforms with their hardware category and maker"
)
DIM_GENRE = Table("gold", "dim_genre", "Genres that have a million seller")
DIM_PUBLISHER = Table("gold", "dim_publisher", "Publishers that have a million seller")
DIM_GAME = Table("gold", "dim_game", "Titles that sold a million on some platform")
FACT = Table("gold", "fact_game_stats", "Sales, rating and popularity of each listing")
FACT_CHANGES = Table(
    "gold", "fact_changes", "Facts that sales corrections add or remove"
)
SALES_CUBE = Table(
    "gold", "sales_cube", "Sales for every mix of genre, platform and year filters"
)
GAME_SKETCHES = Table(
    "gold", "game_sketches", "Sketch of the games read per type and month"
)
SCORECARD = Table(
    "gold", "game_performance", "Sales, rating, hype and engagement, scored 0-100"
)

STAR = (DIM_DATE, DIM_PLATFORM, DIM_GENRE, DIM_PUBLISHER, DIM_GAME, FACT)

# The tables that every refresh rebuilds, in dependency order.
CORE = (BRONZE_SALES, SILVER_SALES, BRONZE_METADATA, SILVER_METADATA, *STAR)

ALL = tuple(table for table in globals().values() if isinstance(table, Table))
