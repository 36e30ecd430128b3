"""Data-quality reports over ledger lines, the registry and the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.amounts import ratio
from balancete.functions.text import is_blank

FLAG_COUNTS = [
    ("n_valor_zero_ou_negativo", "flag_valor_zero_ou_negativo"),
    ("n_valor_invalido", "flag_valor_invalido"),
    ("n_valor_negativo_ou_zero", "flag_valor_negativo_ou_zero"),
    ("n_sem_cadastro", "flag_sem_cadastro"),
    ("n_reg_ans_duplicado_cad", "flag_reg_ans_duplicado_cad"),
    ("n_cnpj_invalido", "flag_cnpj_invalido"),
    ("n_razao_vazia", "flag_razao_vazia"),
]


def quality_report(validated_marked: DataFrame) -> DataFrame:
    """One row of stage row counts and flag counts, zeros on empty input.

    ``validated_marked`` is the validated table built with
    ``mark_first_match=True``: consolidated lines are counted as the rows
    that carry the first registry match, so the ledger is scanned once.
    """
    valid = (F.col("ValorDespesas_num") > 0) & ~is_blank("RazaoSocial") & ~is_blank("UF")
    return validated_marked.agg(
        F.count_if("_first_match").alias("linhas_consolidadas"),
        F.count(F.lit(1)).alias("linhas_validadas"),
        *[F.count_if(flag).alias(name) for name, flag in FLAG_COUNTS],
        F.count_if(valid).alias("linhas_validas"),
    )
