"""Column-name operators and reading extracted CSV files from a folder."""

import collections
import os
import tempfile

from claimledger.operators.columns import apply_aliases, conform, discover_columns, normalize_headers
from claimledger.sources.archives import read_csv_files
from claimledger.sources.ledger import HEADER_ALIASES, read_ledger


def test_header_operators(spark):
    df = spark.createDataFrame([("1", "x", "2024-01-01", "sp")], [" reg_ans ", "Descricao", "DATA_REGISTRO", "uf"])
    norm = normalize_headers(df)
    assert norm.columns == ["REG_ANS", "DESCRICAO", "DATA_REGISTRO", "UF"]
    aliased = apply_aliases(norm, HEADER_ALIASES)
    assert aliased.columns == ["registration_raw", "description", "DATA_REGISTRO", "UF"]
    found = discover_columns(normalize_headers(
        spark.createDataFrame([("2024", "000301", "SP")], ["DATA_REGISTRO_ANS", "REGISTRO_OPERADORA", "UF"])
    ))
    assert found.first().asDict() == {
        "registration_id": "000301", "cnpj": None, "legal_name": None, "state": "SP", "modality": None
    }
    conformed = conform(found.drop("legal_name"), "cnpj string, legal_name string, quarter int", {"legal_name": "N/I"})
    assert conformed.first().asDict() == {"cnpj": None, "legal_name": "N/I", "quarter": None}


def test_read_csv_files_matches_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-files-")
    os.makedirs(os.path.join(folder, "2024"))
    # Made-up ledger files: one Latin-1 with CR line ends, one UTF-8 with a BOM.
    with open(os.path.join(folder, "2024", "1T2024.csv"), "wb") as f:
        f.write("DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n2024-01-01;000301;Eventos médicos;1.000,00\r\n".encode("latin-1"))
    with open(os.path.join(folder, "2T2024.csv"), "wb") as f:
        f.write("\ufeffData;Reg_ANS;Descricao;Valor\n30/06/2024;12;SINISTROS;5,00\n\n".encode("utf-8"))
    lines = read_csv_files(spark, folder)
    got = collections.Counter((r.member, r.line_no) for r in lines.collect())
    assert got == collections.Counter({("1T2024.csv", 1): 1, ("1T2024.csv", 2): 1, ("2T2024.csv", 1): 1,
                                       ("2T2024.csv", 2): 1, ("2T2024.csv", 3): 1})
    rows = {r.member: r for r in read_ledger(lines).collect()}
    assert rows["1T2024.csv"].description == "Eventos médicos"
    assert rows["2T2024.csv"].amount_raw == "5,00"


def test_check_constraints_composite_key(spark):
    from claimledger.operators.constraints import check_constraints, passing_rows

    # Made-up rows: a composite key repeated, a null key part, an over-long code.
    df = spark.createDataFrame(
        [(1, "a", "SP", "x"), (2, "a", "SP", "y"), (3, "b", None, "z"), (4, "c", "RJ", "toolong")],
        "line_no bigint, reg string, uf string, code string",
    )
    v = check_constraints(df, "line_no", primary_key=["reg", "uf"], lengths={"code": 3})
    got = sorted((r.line_no, r.rule) for r in v.collect())
    assert got == [(2, "pk_duplicate"), (3, "pk_null"), (4, "length_code")]
    assert sorted(r.line_no for r in passing_rows(df, v, ["line_no"]).collect()) == [1]
