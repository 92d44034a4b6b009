"""Legal-form and officer-position classifiers.

Both are literal lookup maps followed by ordered substring rules, written as
Spark ``CASE`` expressions so they run inside whole-stage code generation.
The vocabularies below are the fixed tables that decide the published
interest and entity types; their order matters for the substring rules.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownership_spark.functions.text import WHITE_SPACE, strip

# Legal forms (lower case) with their BODS entity type and subtype.  Every form
# not listed under state bodies or trusts is a registered entity.
REGISTERED_FORMS = (
    "private limited company", "public limited company", "limited liability company", "llc", "ltd",
    "plc", "corporation", "inc", "incorporated", "limited partnership", "general partnership",
    "limited liability partnership", "llp", "sole proprietorship", "cooperative", "societe anonyme",
    "sa", "sarl", "sas", "gmbh", "ag", "bv", "nv", "ab", "aps", "as", "oy", "srl", "spa", "sl",
    "charity", "not-for-profit", "nonprofit", "community interest company", "cic", "foundation",
    "association", "foreign company", "branch", "overseas company",
)
STATE_FORMS = {
    "government": "governmentDepartment",
    "government department": "governmentDepartment",
    "state agency": "stateAgency",
    "public body": None,
    "statutory body": None,
    "crown entity": None,
}
TRUST_FORMS = ("trust", "unit trust")

# Officer positions (lower case) in match order, with their BODS interest type.
POSITION_TYPES = (
    ("director", "appointmentOfBoard"),
    ("managing director", "appointmentOfBoard"),
    ("executive director", "appointmentOfBoard"),
    ("non-executive director", "appointmentOfBoard"),
    ("alternate director", "appointmentOfBoard"),
    ("shadow director", "appointmentOfBoard"),
    ("de facto director", "appointmentOfBoard"),
    ("deputy director", "appointmentOfBoard"),
    ("associate director", "appointmentOfBoard"),
    ("joint director", "appointmentOfBoard"),
    ("directeur", "appointmentOfBoard"),
    ("directeur general", "appointmentOfBoard"),
    ("geschaeftsfuehrer", "appointmentOfBoard"),
    ("direktor", "appointmentOfBoard"),
    ("bestuurder", "appointmentOfBoard"),
    ("amministratore", "appointmentOfBoard"),
    ("administrador", "appointmentOfBoard"),
    ("board member", "boardMember"),
    ("member of the board", "boardMember"),
    ("supervisory board member", "boardMember"),
    ("aufsichtsratsmitglied", "boardMember"),
    ("bestuurslid", "boardMember"),
    ("chairman", "boardChair"),
    ("chairwoman", "boardChair"),
    ("chairperson", "boardChair"),
    ("chair", "boardChair"),
    ("president", "boardChair"),
    ("vice president", "boardMember"),
    ("vice chairman", "boardChair"),
    ("deputy chairman", "boardChair"),
    ("vorsitzender", "boardMember"),
    ("voorzitter", "boardMember"),
    ("presidente", "boardMember"),
    ("secretary", "seniorManagingOfficial"),
    ("company secretary", "seniorManagingOfficial"),
    ("corporate secretary", "seniorManagingOfficial"),
    ("assistant secretary", "seniorManagingOfficial"),
    ("joint secretary", "seniorManagingOfficial"),
    ("chief executive", "seniorManagingOfficial"),
    ("chief executive officer", "seniorManagingOfficial"),
    ("ceo", "seniorManagingOfficial"),
    ("chief financial officer", "seniorManagingOfficial"),
    ("cfo", "seniorManagingOfficial"),
    ("chief operating officer", "seniorManagingOfficial"),
    ("coo", "seniorManagingOfficial"),
    ("chief technology officer", "seniorManagingOfficial"),
    ("cto", "seniorManagingOfficial"),
    ("treasurer", "seniorManagingOfficial"),
    ("manager", "seniorManagingOfficial"),
    ("general manager", "seniorManagingOfficial"),
    ("partner", "seniorManagingOfficial"),
    ("general partner", "seniorManagingOfficial"),
    ("limited partner", "seniorManagingOfficial"),
    ("managing partner", "seniorManagingOfficial"),
    ("member", "seniorManagingOfficial"),
    ("managing member", "seniorManagingOfficial"),
    ("liquidator", "seniorManagingOfficial"),
    ("receiver", "seniorManagingOfficial"),
    ("administrator", "seniorManagingOfficial"),
    ("gerant", "seniorManagingOfficial"),
    ("nominee", "nominee"),
    ("nominee director", "nominee"),
    ("nominee shareholder", "nominee"),
    ("nominee secretary", "nominee"),
    ("agent", "otherInfluenceOrControl"),
    ("authorized representative", "otherInfluenceOrControl"),
    ("authorised representative", "otherInfluenceOrControl"),
    ("representative", "otherInfluenceOrControl"),
    ("legal representative", "otherInfluenceOrControl"),
    ("proxy", "otherInfluenceOrControl"),
    ("power of attorney", "otherInfluenceOrControl"),
    ("trustee", "trustee"),
    ("co-trustee", "trustee"),
    ("settlor", "settlor"),
    ("protector", "protector"),
    ("beneficiary", "beneficiaryOfLegalArrangement"),
    ("guardian", "otherInfluenceOrControl"),
    ("shareholder", "shareholding"),
    ("owner", "shareholding"),
    ("subscriber", "shareholding"),
    ("incorporator", "otherInfluenceOrControl"),
    ("founder", "otherInfluenceOrControl"),
)

# Word patterns tried after the substring pass (Unicode word boundaries).
POSITION_PATTERNS = (
    (r"(?iU)\bdirect(or|eur|ör)\b", "appointmentOfBoard"),
    (r"(?iU)\bsecretar", "seniorManagingOfficial"),
    (r"(?iU)\bmanag", "seniorManagingOfficial"),
    (r"(?iU)\bchair", "boardChair"),
    (r"(?iU)\btrustee", "trustee"),
    (r"(?iU)\bnominee", "nominee"),
)

# Interest types that count as beneficial ownership or control.
BENEFICIAL_TYPES = ("shareholding", "votingRights")

# The interest types of the BODS 0.4 codelist.
INTEREST_TYPES = (
    "shareholding", "votingRights", "appointmentOfBoard", "otherInfluenceOrControl",
    "seniorManagingOfficial", "settlor", "trustee", "protector", "beneficiaryOfLegalArrangement",
    "rightsToSurplusAssetsOnDissolution", "rightsToProfitOrIncome", "rightsGrantedByContract",
    "conditionalRightsGrantedByContract", "controlViaCompanyRulesOrArticles",
    "controlByLegalFramework", "boardMember", "boardChair", "unknownInterest",
    "unpublishedInterest", "enjoymentAndUseOfAssets", "rightToProfitOrIncomeFromAssets", "nominee",
    "nominator",
)

# Relationship types that imply a shareholding when no share figures are given.
SHAREHOLDING_RELATIONSHIP_TYPES = ("subsidiary", "parent", "share_parcel", "share")


def _literal_map(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def entity_type(company_type: Column | str) -> Column:
    """``struct<type, subtype>`` for a stripped legal-form text (see ``with_entity_type``)."""
    t = F.lower(F.col(company_type) if isinstance(company_type, str) else company_type)
    forms = [(f, "registeredEntity") for f in REGISTERED_FORMS]
    forms += [(f, "stateBody") for f in STATE_FORMS] + [(f, "arrangement") for f in TRUST_FORMS]
    subtypes = [(f, s) for f, s in STATE_FORMS.items() if s] + [(f, "trust") for f in TRUST_FORMS]
    exact_type = F.try_element_at(_literal_map(forms), t)
    exact_sub = F.try_element_at(_literal_map(subtypes), t)
    etype = (
        F.when(exact_type.isNotNull(), exact_type)
        .when(t.contains("trust"), F.lit("arrangement"))
        .when(t.contains("government") | t.contains("state") | t.contains("crown"), F.lit("stateBody"))
        .otherwise(F.lit("registeredEntity"))
    )
    esub = (
        F.when(exact_type.isNotNull(), exact_sub)
        .when(t.contains("trust"), F.lit("trust"))
        .otherwise(F.lit(None).cast("string"))
    )
    return F.struct(etype.alias("type"), esub.alias("subtype"))


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _position_sql(p: str, with_rule: bool) -> str:
    """SQL ``CASE`` over a stripped, lower-cased position expression ``p``.

    One expression, parsed on the JVM side: the rule chain has about ninety
    branches, which would otherwise cost one gateway call per node.
    """
    exact = ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in POSITION_TYPES)
    exact_hit = f"try_element_at(map({exact}), {p})"
    parts = [f"CASE WHEN {p} IS NULL OR {p} = '' THEN {_sql_text('blank' if with_rule else 'unknownInterest')}"]
    parts.append(f"WHEN {exact_hit} IS NOT NULL THEN {_sql_text('exact') if with_rule else exact_hit}")
    for key, itype in POSITION_TYPES:
        parts.append(f"WHEN contains({p}, {_sql_text(key)}) THEN {_sql_text('substring' if with_rule else itype)}")
    for pattern, itype in POSITION_PATTERNS:
        parts.append(f"WHEN {p} RLIKE {_sql_text(pattern)} THEN {_sql_text('pattern' if with_rule else itype)}")
    parts.append(f"ELSE {_sql_text('default' if with_rule else 'otherInfluenceOrControl')} END")
    return " ".join(parts)


def position_rule(position_key: Column | str) -> Column:
    """Which rule classified a lower-cased, stripped position: blank, exact, substring, pattern or default.

    ``position_key`` is a column name or SQL expression text.
    """
    return F.expr(_position_sql(_sql_arg(position_key), True))


def interest_type(position_key: Column | str) -> Column:
    """BODS interest type of a lower-cased, stripped position: exact key, first substring key, pattern, default."""
    return F.expr(_position_sql(_sql_arg(position_key), False))


def _sql_arg(c: Column | str) -> str:
    if isinstance(c, str):
        return c
    raise TypeError("pass a column name or SQL expression text")


def is_beneficial(itype: Column) -> Column:
    return F.coalesce(itype.isin(*BENEFICIAL_TYPES), F.lit(False))


def with_interest_type(df: DataFrame, position: str, out: str = "interest_type", rule: str | None = None) -> DataFrame:
    """Adds the interest type (and optionally the deciding rule) of a position column.

    The stripped, lower-cased key is its own column so that the long rule
    chain refers to it instead of repeating the cleaning expression.
    """
    key = f"lower(trim(BOTH {_sql_text(WHITE_SPACE)} FROM `{position}`))"
    cols = {out: interest_type(key)}
    if rule:
        cols[rule] = position_rule(key)
    return df.withColumns(cols)


def with_entity_type(df: DataFrame, company_type: str, type_col: str, subtype_col: str) -> DataFrame:
    """Adds entity type and subtype of a legal-form column."""
    et = entity_type(strip(F.col(company_type)))
    return df.withColumns({type_col: et["type"], subtype_col: et["subtype"]})
