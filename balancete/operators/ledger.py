"""The batch chain: consolidate expense lines, enrich them, validate them.

* consolidate: keep expense lines of eligible files in the five-column form.
* enrich: left join to the operator registry by operator id, flagging
  missing and repeated registrations; no row is ever dropped.
* validate: add amount, tax-id and name quality flags; same row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from balancete.functions.amounts import nonpositive_flag, parse_amount
from balancete.functions.keywords import EXPENSE_KEYWORDS, is_expense_description
from balancete.functions.paths import in_extraido, quarter_from_path, readable_name, year_from_path
from balancete.functions.text import empty_to_null, is_blank, only_ascii_digits, strip_ws
from balancete.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

CONSOLIDATED_COLUMNS = ["REG_ANS", "ValorDespesas", "Ano", "Trimestre", "flag_valor_zero_ou_negativo"]
ENRICHED_COLUMNS = CONSOLIDATED_COLUMNS + [
    "CNPJ", "RazaoSocial", "Modalidade", "UF", "flag_sem_cadastro", "flag_reg_ans_duplicado_cad",
]
VALIDATED_COLUMNS = ENRICHED_COLUMNS + [
    "ValorDespesas_num", "flag_valor_invalido", "flag_valor_negativo_ou_zero",
    "CNPJ_limpo", "flag_cnpj_invalido", "flag_razao_vazia",
]


def with_file_period(lines: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add Ano, Trimestre, in_extraido and readable derived from the file path."""
    p = F.col(path_col)
    return lines.withColumns({
        "Ano": year_from_path(p),
        "Trimestre": quarter_from_path(p),
        "in_extraido": in_extraido(p),
        "readable": readable_name(p),
    })


def read_files(lines: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Lines of files consolidation reads: inside an 'extraido' folder, .csv or .txt."""
    return with_file_period(lines, path_col).filter(F.col("in_extraido") & F.col("readable"))


def consolidate(
    lines: DataFrame,
    decimal_sep: str = ".",
    keywords: tuple[str, ...] = EXPENSE_KEYWORDS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Expense lines of all eligible files in the consolidated form.

    ``lines`` has the ledger_lines columns. Files outside an 'extraido' folder
    or with an extension other than .csv/.txt are skipped; lines whose
    description matches the keyword rule are kept, repeats included. ``keep``
    names input columns to carry in front of the five consolidated ones.
    """
    amount = parse_amount("VL_SALDO_FINAL", decimal_sep)
    return (
        read_files(lines)
        .filter(is_expense_description("DESCRICAO", keywords))
        .select(
            *keep,
            "REG_ANS",
            amount.alias("ValorDespesas"),
            "Ano",
            "Trimestre",
        )
        .withColumn("flag_valor_zero_ou_negativo", nonpositive_flag("ValorDespesas"))
    )


def prepare_registry(registry: DataFrame) -> DataFrame:
    """Registry rows keyed by stripped operator id, with the key's row count.

    Text is kept as it is except that empty text becomes NULL. Repeated ids
    (branches and exact copies) are kept: each copy matches on its own.
    """
    key = strip_ws("REGISTRO_OPERADORA")
    return (
        registry.select(
            key.alias("_key"),
            empty_to_null("CNPJ").alias("CNPJ"),
            empty_to_null("Razao_Social").alias("RazaoSocial"),
            empty_to_null("Modalidade").alias("Modalidade"),
            empty_to_null("UF").alias("UF"),
        )
        .filter(F.col("_key").isNotNull())
        .withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy("_key")))
        .withColumn("_key_ordinal", F.row_number().over(Window.partitionBy("_key").orderBy("CNPJ", "RazaoSocial")))
    )


def enrich(
    consolidated: DataFrame,
    registry: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    mark_first_match: bool = False,
) -> DataFrame:
    """Left join of consolidated lines to the registry by stripped operator id.

    Each line yields one row per registry row with an equal key, or one row
    with NULL registry fields. flag_sem_cadastro: no tax id after the join
    (also for a match without tax id). flag_reg_ans_duplicado_cad: the key is
    held by two or more registry rows. Extra leading columns of
    ``consolidated`` are carried through. With ``mark_first_match`` a last
    column ``_first_match`` is true for exactly one output row per input
    line, so input lines can be counted after the join without a second scan.
    """
    reg = bounded_broadcast(prepare_registry(registry), broadcast_rows)
    extra = [c for c in consolidated.columns if c not in CONSOLIDATED_COLUMNS]
    fact = consolidated.withColumn("REG_ANS", strip_ws("REG_ANS"))
    joined = fact.join(reg, fact["REG_ANS"] == reg["_key"], "left")
    return joined.select(
        *extra,
        *CONSOLIDATED_COLUMNS,
        "CNPJ", "RazaoSocial", "Modalidade", "UF",
        F.col("CNPJ").isNull().alias("flag_sem_cadastro"),
        F.coalesce(F.col("_key_rows") > 1, F.lit(False)).alias("flag_reg_ans_duplicado_cad"),
        *([F.coalesce(F.col("_key_ordinal") == 1, F.lit(True)).alias("_first_match")] if mark_first_match else []),
    )


def validate(enriched: DataFrame) -> DataFrame:
    """Add amount, tax-id and name flags; every row is kept, flags never NULL."""
    cnpj_digits = only_ascii_digits("CNPJ")
    return (
        enriched
        .withColumn("ValorDespesas_num", F.col("ValorDespesas"))
        .withColumn("flag_valor_invalido", F.col("ValorDespesas_num").isNull())
        .withColumn("flag_valor_negativo_ou_zero", nonpositive_flag("ValorDespesas_num"))
        .withColumn("CNPJ_limpo", cnpj_digits)
        .withColumn("flag_cnpj_invalido", F.coalesce(F.length("CNPJ_limpo") != 14, F.lit(True)))
        .withColumn("flag_razao_vazia", is_blank("RazaoSocial"))
    )


def validated_lines(
    lines: DataFrame,
    registry: DataFrame,
    decimal_sep: str = ".",
    keep: tuple[str, ...] = (),
    mark_first_match: bool = False,
) -> DataFrame:
    """Consolidate, enrich and validate in one lazy plan."""
    consolidated = consolidate(lines, decimal_sep=decimal_sep, keep=keep)
    return validate(enrich(consolidated, registry, mark_first_match=mark_first_match))


def usable_in_summary() -> Column:
    """Whether the expense summary uses a validated row: positive amount, non-blank name and state."""
    return (F.col("ValorDespesas_num") > 0) & ~is_blank("RazaoSocial") & ~is_blank("UF")


def valid_for_summary(validated: DataFrame) -> DataFrame:
    """Rows the expense summary uses."""
    return validated.filter(usable_in_summary())
