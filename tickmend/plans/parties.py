"""Extract the parties (people and organisations) linked to a member, keyed by standardised name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from tickmend.functions.names import party_slots, standardize_name
from tickmend.operators.frames import compute_once
from tickmend.operators.keys import KeyLookupRule

# A member has one operator, but may have several parties in each of the linked roles.
LINKED_ROLES = ("supervisor", "owner", "organization")
ROLES = ("operator", *LINKED_ROLES)


def build_party_key_rule(key: str, table: str) -> KeyLookupRule:
    """Build the rule that looks up a linked party's surrogate key in the dimension for its role."""
    return KeyLookupRule(
        key, table, "dim_id", {"dim_name": "party_role", "natural_key": "party_name"}
    )


def unpivot_roles(members: DataFrame, roles: Sequence[str], name: str) -> DataFrame:
    """Unpivot the `<role>_name` columns to one row per member and `party_role`, with the value in column `name`."""
    stack_args = ", ".join(f"'{role}', {role}_name" for role in roles)
    unpivoted = members.selectExpr(
        "*", f"stack({len(roles)}, {stack_args}) AS (party_role, {name})"
    )
    return unpivoted.drop(*(f"{role}_name" for role in roles))


def clean_names(
    members: DataFrame, roles: Sequence[str], stop_words: Sequence[str]
) -> DataFrame:
    """Return one row per member and role, with the `raw_name` and its standardised `clean_name`."""
    return compute_once(
        unpivot_roles(members, roles, "raw_name"),
        clean_name=standardize_name(col("raw_name"), stop_words),
    )


def with_clean_names(members: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace each role's name column with its standardised value."""
    return members.withColumns(
        {
            f"{role}_name": standardize_name(col(f"{role}_name"), stop_words)
            for role in ROLES
        }
    )


def split_parties(names: DataFrame) -> DataFrame:
    """Explode `clean_name` to one row per `slot_no` and `party_name`. Empty slots are dropped without renumbering."""
    return (
        names.select(
            "*",
            posexplode(party_slots(col("clean_name"))).alias(
                "slot_index", "party_name"
            ),
        )
        .filter("party_name != ''")
        .selectExpr("* EXCEPT (slot_index, clean_name)", "slot_index + 1 AS slot_no")
    )


def summarize_spelling_variants(names: DataFrame) -> DataFrame:
    """Count entries, events and spellings per match key from `clean_names`, and find the most frequent spelling."""
    match_key = ["party_role", "clean_name"]
    return (
        names.filter("clean_name != ''")
        .groupingSets(
            [[*match_key, "raw_name"], [*match_key, "event_id"]],
            *match_key,
            "raw_name",
            "event_id",
        )
        .agg(expr("count(*) AS n"))
        .selectExpr("*", "if(raw_name IS NULL, NULL, n) AS n_spelled")
        .groupBy(*match_key)
        .agg(
            expr("sum(n_spelled) AS n_entries"),
            expr("count(event_id) AS n_events"),
            expr("count(raw_name) AS n_spellings"),
            expr(
                "min_by(raw_name, struct(-n, raw_name)) FILTER (WHERE raw_name IS NOT NULL) AS top_spelling"
            ),
            expr("max(n_spelled) AS top_entries"),
        )
    )
