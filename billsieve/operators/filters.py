"""Search filters over the bill table: the finder's form fields, evaluated locally.

Each field has one predicate function returning a boolean ``Column`` (or
``None`` when the parameter is open), and one DataFrame filter built on it.
``run_searches`` evaluates the same predicates for many saved searches at
once, so single filters and saved searches always agree.

Matching rules: text fields compare folded (lower case, accented vowels read
plain, ``ñ`` kept) and trimmed; numbers and dates compare as values; a bill
lacking a constrained value does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.config import LABELS, Labels
from billsieve.functions.text import fold, fold_trim, squeeze_ends


def meta(label: str) -> Column:
    """The bill's metadata value for ``label`` (``NULL`` when missing)."""
    return F.try_element_at(F.col("metadata"), F.lit(label))


def filing_date(labels: Labels = LABELS) -> Column:
    """Filing date: the metadata date read as ``dd/MM/yyyy``."""
    v = squeeze_ends(meta(labels.filing_date))
    return F.when(v.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(v, "dd/MM/yyyy"))


def agenda_parts(labels: Labels = LABELS) -> tuple[Column, Column]:
    """Agenda number and year from the ``number/year`` metadata value."""
    v = squeeze_ends(meta(labels.agenda))
    ok = v.rlike(r"^\d+\s*/\s*\d+$")
    number = F.when(ok, F.regexp_extract(v, r"^(\d+)", 1).try_cast("int"))
    year = F.when(ok, F.regexp_extract(v, r"(\d+)$", 1).try_cast("int"))
    return number, year


def law_number(labels: Labels = LABELS) -> Column:
    v = squeeze_ends(meta(labels.law))
    return F.when(v.rlike(r"^\d+$"), v.try_cast("int"))


# --- predicates: Column in, Column out; None means "no constraint" -------------------


def _lit_or_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def type_matches(value) -> Column:
    return fold_trim(F.col("bill_type")) == fold_trim(_lit_or_col(value))


def chamber_matches(value, labels: Labels = LABELS) -> Column:
    return fold_trim(meta(labels.chamber)) == fold_trim(_lit_or_col(value))


def signer_matches(value, labels: Labels = LABELS) -> Column:
    needle = fold(_lit_or_col(value))
    return F.exists("signers", lambda s: F.contains(fold(s[labels.signer_name]), needle))


def committee_matches(value, labels: Labels = LABELS) -> Column:
    needle = fold_trim(_lit_or_col(value))
    return F.exists("referrals", lambda r: fold_trim(r[labels.committee]) == needle)


def date_in_range(start, end, labels: Labels = LABELS) -> Column:
    d = filing_date(labels)
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (F.coalesce(d >= _lit_or_col(start), F.lit(True)) if isinstance(start, Column) else d >= F.lit(start))
    if end is not None:
        cond = cond & (F.coalesce(d <= _lit_or_col(end), F.lit(True)) if isinstance(end, Column) else d <= F.lit(end))
    return cond


def status_holds(label: str, labels: Labels = LABELS) -> Column:
    return F.coalesce(squeeze_ends(meta(label)) == labels.yes, F.lit(False))


def keyword_hits(keywords: Column) -> Column:
    """Keywords (as given) that are folded substrings of the folded title or summary."""
    t = fold(F.coalesce(F.col("title"), F.lit("")))
    s = fold(F.coalesce(F.col("summary"), F.lit("")))
    return F.filter(keywords, lambda k: F.contains(t, fold(k)) | F.contains(s, fold(k)))


def clean_keyword_list(keywords: list[str]) -> list[str]:
    """Trim, drop empties and case-sensitive repeats (first kept)."""
    out: list[str] = []
    for k in keywords or []:
        k = k.strip()
        if k and k not in out:
            out.append(k)
    return out


# --- DataFrame filters -------------------------------------------------------------


def filter_type(bills: DataFrame, bill_type: str | None) -> DataFrame:
    if bill_type is None:
        return bills
    return bills.filter(F.coalesce(type_matches(bill_type), F.lit(False)))


def filter_docket(bills: DataFrame, number: int | None = None, origin: str | None = None, year: int | None = None) -> DataFrame:
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col("docket_year") == year)
    if number is not None:
        cond = cond & (F.col("docket_number") == number)
    if origin is not None:
        cond = cond & (F.upper(F.col("docket_origin")) == origin.upper())
    return bills.filter(F.coalesce(cond, F.lit(False)))


def filter_chamber(bills: DataFrame, chamber: str | None, labels: Labels = LABELS) -> DataFrame:
    if chamber is None:
        return bills
    return bills.filter(F.coalesce(chamber_matches(chamber, labels), F.lit(False)))


def filter_signer(bills: DataFrame, name: str | None, labels: Labels = LABELS) -> DataFrame:
    """Bills with a signer whose folded name contains the folded text; adds ``n_matching``.

    Without a name every bill stays, and all its signers count.
    """
    if name is None:
        return bills.withColumn("n_matching", F.size(F.coalesce("signers", F.array())).cast("int"))
    needle = fold(F.lit(name))
    hits = F.filter("signers", lambda s: F.coalesce(F.contains(fold(s[labels.signer_name]), needle), F.lit(False)))
    return bills.withColumn("n_matching", F.size(hits).cast("int")).filter(F.col("n_matching") > 0)


def filter_committee(bills: DataFrame, committee: str | None, labels: Labels = LABELS) -> DataFrame:
    if committee is None:
        return bills
    return bills.filter(F.coalesce(committee_matches(committee, labels), F.lit(False)))


def filter_dates(bills: DataFrame, start=None, end=None, labels: Labels = LABELS) -> DataFrame:
    """Bills filed within ``[start, end]`` (dates or ``None`` for an open end); adds ``filing_date``."""
    return bills.withColumn("filing_date", filing_date(labels)).filter(F.coalesce(date_in_range(start, end, labels), F.lit(False)))


def filter_keywords(bills: DataFrame, keywords: list[str]) -> DataFrame:
    """Bills whose title or summary contains any keyword; ``tags`` lists the matches in given order."""
    kws = clean_keyword_list(keywords)
    arr = F.array(*[F.lit(k) for k in kws]) if kws else F.array().cast("array<string>")
    return bills.withColumn("tags", keyword_hits(arr)).filter(F.size("tags") > 0)


def filter_agenda(bills: DataFrame, number: int | None = None, year: int | None = None, labels: Labels = LABELS) -> DataFrame:
    """Bills whose agenda item has the given number and year; adds ``agenda_number``."""
    n, y = agenda_parts(labels)
    cond = n.isNotNull() & y.isNotNull()
    if number is not None:
        cond = cond & (n == number)
    if year is not None:
        cond = cond & (y == year)
    return bills.withColumn("agenda_number", n).filter(F.coalesce(cond, F.lit(False)))


def filter_law(bills: DataFrame, law: int | None, labels: Labels = LABELS) -> DataFrame:
    if law is None:
        return bills
    return bills.filter(F.coalesce(law_number(labels) == law, F.lit(False)))


def filter_status(
    bills: DataFrame,
    report_deputies: bool | None = None,
    report_senate: bool | None = None,
    approved_deputies: bool | None = None,
    approved_senate: bool | None = None,
    labels: Labels = LABELS,
) -> DataFrame:
    """Each flag set to true requires its status label to read ``Sí``."""
    cond = F.lit(True)
    for flag, label in [
        (report_deputies, labels.report_deputies),
        (report_senate, labels.report_senate),
        (approved_deputies, labels.approved_deputies),
        (approved_senate, labels.approved_senate),
    ]:
        if flag:
            cond = cond & status_holds(label, labels)
    return bills.filter(cond)


def select_sections(
    bills: DataFrame,
    show_proceedings: bool = True,
    show_reports: bool = True,
    show_signers: bool = True,
    show_committees: bool = True,
    labels: Labels = LABELS,
) -> DataFrame:
    """Keep only the sections asked for; hiding reports drops the report labels from ``metadata``."""
    cols = [F.col("exp")]
    md = F.col("metadata")
    if not show_reports:
        hidden = [labels.report_deputies, labels.report_senate]
        md = F.map_filter(md, lambda k, v: ~k.isin(hidden))
    cols.append(md.alias("metadata"))
    if show_signers:
        cols.append(F.col("signers"))
    if show_committees:
        cols.append(F.col("referrals"))
    if show_proceedings:
        cols.append(F.col("proceedings"))
    return bills.select(*cols)
