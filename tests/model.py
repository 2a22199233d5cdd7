"""Plain-Python model of the ledger rules, used to check the Spark jobs.

It reads the same Parquet tables with pyarrow and applies each rule line by
line with the standard library (``csv``, ``datetime``, ``decimal``), so it is
an independent, brute-force statement of what the jobs must return.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

ALIASES = {
    "DATA": "raw_date",
    "DT_FIM_EXERCICIO": "raw_date",
    "REG_ANS": "registration_raw",
    "CD_CONTA_CONTABIL": "account",
    "DESCRICAO": "description",
    "VL_SALDO_FINAL": "amount_raw",
    "VALOR": "amount_raw",
    "NR_CNPJ": "cnpj_raw",
    "CNPJ": "cnpj_raw",
    "NM_RAZAO_SOCIAL": "legal_name_raw",
    "RAZAO_SOCIAL": "legal_name_raw",
}
CANON = ["raw_date", "registration_raw", "account", "description", "amount_raw", "cnpj_raw", "legal_name_raw"]


def load(path):
    return pq.read_table(path).to_pylist()


def split(text):
    return next(csv.reader([text], delimiter=";", quotechar='"'))


def files_of(lines):
    files = {}
    for r in lines:
        files.setdefault((r["archive"], r["member"]), []).append(r)
    for rows in files.values():
        rows.sort(key=lambda r: r["line_no"])
    return files


def profile(rows):
    try:
        for r in rows:
            r["raw"].decode("utf-8")
        enc = "UTF-8"
    except UnicodeDecodeError:
        enc = "ISO-8859-1"
    first = next((r["raw"] for r in rows if r["line_no"] == 1), None)
    bom = first is not None and first.startswith(b"\xef\xbb\xbf")
    header = None
    if first is not None:
        header = decode(first[3:] if bom else first, enc)
    return enc, bom, header


def decode(b, enc):
    s = b.decode("utf-8" if enc == "UTF-8" else "latin-1")
    return s[:-1] if s.endswith("\r") else s


def read_ledger(lines):
    """Rows as dicts with the canonical columns, plus malformed lines."""
    out, bad, meta = [], [], {}
    for key, rows in files_of(lines).items():
        enc, bom, header = profile(rows)
        names = split(header) if header is not None else []
        canon = [ALIASES.get(n.strip().upper()) for n in names]
        usable = "description" in canon and "amount_raw" in canon
        meta[key] = dict(encoding=enc, has_bom=bom, header=header, usable=usable, names=names, lines=len(rows))
        for r in rows:
            if r["line_no"] == 1:
                continue
            text = decode(r["raw"], enc)
            if text == "":
                continue
            f = split(text)
            if len(f) > len(names):
                bad.append(dict(archive=key[0], member=key[1], line_no=r["line_no"], field_count=len(f), expected_count=len(names), line=text))
                continue
            row = dict(archive=key[0], member=key[1], line_no=r["line_no"])
            for c in CANON:
                row[c] = None
            for i, c in enumerate(canon):
                if c is not None and row[c] is None and i < len(f):
                    row[c] = f[i] if f[i] != "" else None
            row["_usable"] = usable
            out.append(row)
    return out, bad, meta


def clean_reg(s):
    if s is None:
        return None
    if s.endswith(".0"):
        s = s[:-2]
    return s.strip().replace('"', "")


def registry_keys(registry, source="Relatorio_cadop.csv"):
    keys = {}
    for r in sorted((r for r in registry if r["source_file"] == source), key=lambda r: r["line_no"]):
        k = r["registro_operadora"]
        if k is None:
            continue
        k = k.replace('"', "").strip()
        keys.setdefault(k, r)
    return keys


def probes(reg):
    return [reg, reg.lstrip("0"), reg.rjust(6, "0") if len(reg) < 6 else reg]


NUM = re.compile(r"^ *-?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")


def read_dec(s):
    if s is None or not NUM.match(s):
        return None
    try:
        d = Decimal(s.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** 16:
        return None
    return d


def br(s):
    return None if s is None else read_dec(s.replace(".", "").replace(",", "."))


def plain(s):
    return None if s is None else read_dec(s.replace(",", "."))


def auto(s):
    if s is None:
        return None
    return br(s) if "," in s else read_dec(s)


def parse_date(s):
    if s is None:
        return None
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            if fmt == "%Y-%m-%d" and not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
                continue
            if fmt != "%Y-%m-%d" and not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s):
                continue
            return dt.datetime.strptime(s, fmt).date()
        except ValueError:
            pass
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s)
    if m:
        try:
            return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        except ValueError:
            return None
    return None


def consolidate(lines, registry):
    rows, _, _ = read_ledger(lines)
    keys = registry_keys(registry)
    out = []
    for r in rows:
        if not r["_usable"] or r["description"] is None:
            continue
        low = r["description"].lower()
        if "evento" not in low and "sinistro" not in low:
            continue
        reg = clean_reg(r["registration_raw"])
        hit, probe = None, None
        if reg is not None:
            for i, p in enumerate(probes(reg), start=1):
                if p in keys:
                    hit, probe = keys[p], i
                    break
        cnpj = r["cnpj_raw"] or (hit["cnpj"] if hit else None) or (f"Reg: {reg}" if reg is not None else None)
        name = r["legal_name_raw"] or (hit["razao_social"] if hit else None) or (f"ID: {reg}" if reg is not None else None)
        a = br(r["amount_raw"])
        d = parse_date(r["raw_date"])
        out.append(
            dict(
                archive=r["archive"], member=r["member"], line_no=r["line_no"], registration=reg,
                cnpj=cnpj, legal_name=name, raw_date=r["raw_date"], event_date=d,
                quarter=None if d is None else (d.month - 1) // 3 + 1, year=None if d is None else d.year,
                account=r["account"], amount=a if a is not None else Decimal("0.00"), amount_parsed=a is not None,
                _probe=probe, _cnpj_raw=r["cnpj_raw"],
            )
        )
    return out


# --------------------------------------------------------------------------
# Brute-force statements of the downstream jobs.  Every function returns a
# list of tuples in the job's column order.


def digits(s):
    return None if s is None else re.sub(r"[^0-9]", "", s)


def cnpj_valid(s):
    d = digits(s)
    if d is None or len(d) != 14 or len(set(d)) == 1:
        return False
    def check(ds, weights):
        r = sum(int(a) * w for a, w in zip(ds, weights)) % 11
        return 0 if r < 2 else 11 - r
    w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    w2 = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    return int(d[12]) == check(d[:12], w1) and int(d[13]) == check(d[:13], w2)


def half_up(num, den):
    """num / den rounded half away from zero to cents (Decimal in, Decimal out)."""
    q = (Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q


def detect_encodings(lines):
    _, _, meta = read_ledger(lines)
    return [(a, m, v["encoding"], v["has_bom"], v["lines"], v["header"]) for (a, m), v in meta.items()]


def map_headers(lines):
    _, _, meta = read_ledger(lines)
    out = []
    for (a, m), v in meta.items():
        for i, n in enumerate(v["names"], start=1):
            norm = n.strip().upper()
            out.append((a, m, i, n, norm, ALIASES.get(norm), v["usable"]))
    return out


def clean_registry(registry, source="Relatorio_cadop.csv"):
    best = {}
    for r in registry:
        if r["source_file"] != source:
            continue
        k = digits(r["cnpj"])
        if k not in best or r["line_no"] < best[k]["line_no"]:
            best[k] = r
    return [(k, r["registro_operadora"], r["razao_social"], r["uf"], r["modalidade"], r["line_no"]) for k, r in best.items()]


DIM_LEN = {"registration_id": 10, "cnpj": 14, "legal_name": 255, "modality": 100, "state": 2}


def dim_violations(clean):
    rows = [dict(cnpj=c, registration_id=reg, legal_name=n, state=(None if s == "" else s), modality=mo, line_no=ln)
            for c, reg, n, s, mo, ln in clean]
    out = []
    first_reg, first_cnpj = {}, {}
    for r in sorted(rows, key=lambda r: r["line_no"]):
        first_reg.setdefault(r["registration_id"], r["line_no"])
        first_cnpj.setdefault(r["cnpj"], r["line_no"])
    for r in rows:
        rules = []
        if r["registration_id"] is None:
            rules.append("pk_null")
        elif first_reg[r["registration_id"]] < r["line_no"]:
            rules.append("pk_duplicate")
        if r["cnpj"] is None:
            rules.append("cnpj_null")
        elif first_cnpj[r["cnpj"]] < r["line_no"]:
            rules.append("cnpj_duplicate")
        if r["legal_name"] is None:
            rules.append("name_null")
        for c, n in DIM_LEN.items():
            if r[c] is not None and len(r[c]) > n:
                rules.append(f"length_{c}")
        out += [(r["line_no"], r["registration_id"], r["cnpj"], rule) for rule in rules]
    return out, rows


def load_dim(clean):
    viol, rows = dim_violations(clean)
    bad = {v[0] for v in viol}
    return [(r["registration_id"], r["cnpj"], r["legal_name"], r["modality"], r["state"]) for r in rows if r["line_no"] not in bad]


def strip_punct(s):
    return None if s is None else s.replace(".", "").replace("/", "").replace("-", "")


def load_fact(claims, dim):
    keys = {d[1] for d in dim if d[1] is not None}
    fact, rejected = [], []
    for c in claims:
        cn = strip_punct(c["cnpj"])
        if c["event_date"] is None:
            rejected.append((c["archive"], c["member"], c["line_no"], "null_event_date"))
        elif cn is not None and cn not in keys:
            rejected.append((c["archive"], c["member"], c["line_no"], "unknown_cnpj"))
        else:
            fact.append(dict(archive=c["archive"], member=c["member"], line_no=c["line_no"], cnpj=cn,
                             event_date=c["event_date"], quarter=c["quarter"], year=c["year"], amount=c["amount"]))
    return fact, rejected


def enrich(claims, clean):
    reg = {c[0]: c for c in clean if c[0] not in (None, "")}
    out = []
    for c in claims:
        k = digits(c["cnpj"])
        hit = reg.get(k) if k else None
        def val(i, default):
            v = hit[i] if hit else None
            return default if v in (None, "") else v
        out.append((c["archive"], c["member"], c["line_no"], c["cnpj"], c["legal_name"], c["quarter"], c["year"],
                    c["amount"], cnpj_valid(c["cnpj"]), val(1, "N/I"), val(3, "N/I"), val(4, "Desconhecida")))
    return out


def summarize(enriched):
    import statistics
    groups = {}
    for r in enriched:
        groups.setdefault((r[4], r[9], r[11], r[10]), []).append(r[7])
    out = []
    for k, vals in groups.items():
        total = sum(vals, Decimal("0"))
        mean = half_up(total, len(vals))
        sd = Decimal("0.00") if len(vals) == 1 else Decimal(str(round(statistics.stdev([float(v) for v in vals]), 2))).quantize(Decimal("0.01"))
        out.append((*k, total, mean, sd, len(vals)))
    return out


def quarterly_totals(fact):
    g = {}
    for f in fact:
        k = (f["cnpj"], f["year"], f["quarter"])
        t = g.setdefault(k, [Decimal("0"), 0, 0])
        t[0] += f["amount"]; t[1] += 1; t[2] += f["amount"] < 0
    return [(*k, v[0], v[1], v[2]) for k, v in g.items()]


def market_average(fact):
    g = {}
    for f in fact:
        t = g.setdefault((f["year"], f["quarter"]), [0, Decimal("0")])
        t[0] += 1; t[1] += f["amount"]
    return [(y, q, n, t, half_up(t, n)) for (y, q), (n, t) in g.items()]


def flag_above(fact):
    m = {(y, q): (n, t) for y, q, n, t, _ in market_average(fact)}
    out = []
    for f in fact:
        n, t = m[(f["year"], f["quarter"])]
        out.append((f["archive"], f["member"], f["line_no"], f["cnpj"], f["year"], f["quarter"], f["amount"],
                    1 if f["amount"] * n > t else 0))
    return out


def above_market(fact, dim, minimum=2):
    names = {d[1]: d[2] for d in dim}
    g = {}
    for r in flag_above(fact):
        if r[3] in names:
            g[names[r[3]]] = g.get(names[r[3]], 0) + r[7]
    return [(k, v) for k, v in g.items() if v >= minimum]


def above_market_by_quarter(fact, dim, minimum=2):
    names = {d[1]: d[2] for d in dim}
    q = quarterly_totals(fact)
    per = {}
    for c, y, qq, t, n, _ in q:
        s = per.setdefault((y, qq), [0, Decimal("0")])
        s[0] += 1; s[1] += t
    cnt = {}
    for c, y, qq, t, n, _ in q:
        g, s = per[(y, qq)]
        if t * g > s:
            cnt[c] = cnt.get(c, 0) + 1
    return [(c, names[c], v) for c, v in cnt.items() if v >= minimum and c in names]


def _growth_rows(per, dim, k=5):
    names = {d[1]: d[2] for d in dim}
    rows = set()
    for c, (first, last, qc) in per.items():
        if c in names and qc > 1 and first > 0:
            rows.add((names[c], first, last, half_up((last - first) * 100, first)))
    return sorted(rows, key=lambda r: (-r[3], r[0], r[1]))[:k]


def top_growth(fact, dim):
    by = {}
    for f in fact:
        by.setdefault(f["cnpj"], []).append(f)
    per = {}
    for c, rows in by.items():
        key = lambda f: (f["archive"], f["member"], f["line_no"])
        first = min(rows, key=lambda f: (f["event_date"], key(f)))
        last = min(rows, key=lambda f: (-f["event_date"].toordinal(), key(f)))
        per[c] = (first["amount"], last["amount"], len({f["quarter"] for f in rows}))
    return _growth_rows(per, dim)


def top_growth_by_quarter(fact, dim):
    q = {}
    for c, y, qq, t, n, _ in quarterly_totals(fact):
        q.setdefault(c, []).append((y, qq, t))
    per = {}
    for c, rows in q.items():
        rows.sort()
        per[c] = (rows[0][2], rows[-1][2], len(rows))
    return _growth_rows(per, dim)


def top_states(fact, dim, k=5):
    st = {d[1]: d[4] for d in dim}
    g = {}
    for f in fact:
        s = st.get(f["cnpj"])
        if f["cnpj"] in st and s is not None:
            t = g.setdefault(s, [Decimal("0"), set()])
            t[0] += f["amount"]; t[1].add(f["cnpj"])
    rows = [(s, t, len(cs), half_up(t, len(cs))) for s, (t, cs) in g.items()]
    return sorted(rows, key=lambda r: (-r[1], r[0]))[:k]


def dashboard_states(stats, k=5):
    g = {}
    for r in stats:
        g[r[3]] = g.get(r[3], Decimal("0")) + r[4]
    return sorted(g.items(), key=lambda r: (-r[1], r[0]))[:k]


def audit_amounts(claims):
    g = {}
    for c in claims:
        t = g.setdefault((c["archive"], c["member"]), [0, 0, 0, 0])
        t[0] += 1; t[1] += c["amount"] < 0; t[2] += c["amount"] == 0; t[3] += not c["amount_parsed"]
    return [(*k, *v) for k, v in g.items()]


def audit_dates(claims):
    g = {}
    for c in sorted(claims, key=lambda c: c["line_no"]):
        if c["quarter"] is not None:
            continue
        t = g.setdefault((c["archive"], c["member"]), [0, []])
        t[0] += 1
        if c["raw_date"] is not None and c["raw_date"] not in t[1]:
            t[1].append(c["raw_date"])
    return [(*k, n, s[:3]) for k, (n, s) in g.items()]


def name_conflicts(claims):
    g = {}
    for c in claims:
        t = g.setdefault(c["cnpj"], [set(), 0])
        if c["legal_name"] is not None:
            t[0].add(c["legal_name"])
        t[1] += 1
    return [(k, len(n), sorted(n), r) for k, (n, r) in g.items() if len(n) > 1]


def quality_report(claims):
    out = []
    for a, m, n, neg, zero, _ in audit_amounts(claims):
        if neg:
            out.append((f"{a}::{m}", "negative_amount", neg, []))
        if zero:
            out.append((f"{a}::{m}", "zero_amount", zero, []))
    for a, m, n, s in audit_dates(claims):
        out.append((f"{a}::{m}", "invalid_date", n, s))
    for c, n, names, _ in name_conflicts(claims):
        out.append((c, "name_conflict", n, names))
    return out


def audit_tax_ids(claims):
    inv = [c["cnpj"] for c in claims if not cnpj_valid(c["cnpj"])]
    return [(len(claims), len(inv), len({x for x in inv if x is not None}))]


def late_rows(claims):
    out = []
    for c in claims:
        name = c["member"].split("/")[-1]
        m = re.fullmatch(r"([1-4])[tT]([0-9]{4})\.[cC][sS][vV]", name)
        if not m or c["event_date"] is None:
            continue
        fq, fy = int(m.group(1)), int(m.group(2))
        if (c["year"], c["quarter"]) != (fy, fq):
            out.append((c["archive"], c["member"], c["line_no"], fy, fq, c["year"], c["quarter"],
                        (fy * 4 + fq) - (c["year"] * 4 + c["quarter"]), c["amount"]))
    return out


def nested_account_overlap(claims):
    groups = {}
    rows = [c for c in claims if c["account"] is not None and c["event_date"] is not None]
    for c in rows:
        groups.setdefault((c["archive"], c["member"], c["registration"], c["event_date"]), set()).add(c["account"])
    out = []
    for c in rows:
        accs = groups[(c["archive"], c["member"], c["registration"], c["event_date"])]
        n = sum(1 for p in accs if len(p) < len(c["account"]) and c["account"].startswith(p))
        if n:
            out.append((c["archive"], c["member"], c["line_no"], c["registration"], c["event_date"], c["account"], n, c["amount"]))
    return out


def orphan_registrations(claims):
    g = {}
    for c in claims:
        if c["_probe"] is not None or c["registration"] is None:
            continue
        t = g.setdefault(c["registration"], [0, set(), Decimal("0"), []])
        t[0] += 1; t[1].add((c["archive"], c["member"])); t[2] += c["amount"]
        if c["year"] is not None:
            t[3].append(c["year"])
    return [(k, n, len(f), s, min(y) if y else None, max(y) if y else None) for k, (n, f, s, y) in g.items()]


def repeated_lines(lines):
    g = {}
    for r in lines:
        if r["line_no"] <= 1 or len(r["raw"]) == 0:
            continue
        t = g.setdefault(r["raw"], [0, set(), None])
        t[0] += 1; t[1].add((r["archive"], r["member"]))
        k = (r["archive"], r["member"], r["line_no"])
        if t[2] is None or k < t[2]:
            t[2] = k
    return [(raw, n, len(f), *first) for raw, (n, f, first) in g.items() if n >= 2]


def duplicate_deliveries(lines):
    files = {k: tuple((r["line_no"], r["raw"]) for r in rows) for k, rows in files_of(lines).items()}
    keys = sorted(files)
    out = []
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if files[a] == files[b]:
                out.append((a[0], a[1], b[0], b[1], len(files[a])))
    return out


def list_insurers(requests, clean):
    rows = sorted(clean, key=lambda r: r[5])
    shown = [tuple("" if v is None else v for v in (r[1], r[0], r[2], r[3], r[4])) for r in rows]
    out = []
    for q in requests:
        if q["route"] != "insurers":
            continue
        page = 1 if q["page"] is None else q["page"]
        lim = 10 if q["page_limit"] is None else q["page_limit"]
        if page < 1 or not 1 <= lim <= 100:
            out.append((q["request_id"], "invalid", page, lim, None, None, None))
            continue
        s = (q["search"] or "").upper()
        m = [r for r in shown if s == "" or s in r[2].upper() or s in r[0].upper()]
        data = m[(page - 1) * lim: page * lim]
        out.append((q["request_id"], "ok", page, lim, len(m), -(-len(m) // lim), data))
    return out


def _first_by_reg(clean):
    best = {}
    for r in sorted(clean, key=lambda r: r[5]):
        shown = tuple("" if v is None else v for v in (r[1], r[0], r[2], r[3], r[4]))
        best.setdefault(shown[0], shown)
    return best


def insurer_detail(requests, clean):
    best = _first_by_reg(clean)
    out = []
    for q in requests:
        if q["route"] != "insurer":
            continue
        hit = best.get(q["registration"]) if q["registration"] is not None else None
        out.append((q["request_id"], hit is not None, *(hit if hit else (None,) * 5)))
    return out


def expense_history(requests, clean, claims):
    best = _first_by_reg(clean)
    by = {}
    for c in sorted(claims, key=lambda c: (c["archive"], c["member"], c["line_no"])):
        by.setdefault(strip_punct(c["cnpj"]), []).append(c)
    out = []
    for q in requests:
        if q["route"] != "expenses":
            continue
        hit = best.get(q["registration"]) if q["registration"] is not None else None
        if hit is None:
            out.append((q["request_id"], 0, "unknown_insurer") + (None,) * 7)
            continue
        rows = by.get(hit[1], [])
        if not rows:
            out.append((q["request_id"], 0, "no_expenses") + (None,) * 7)
        for i, c in enumerate(rows, start=1):
            label = None if c["quarter"] is None else f"{c['quarter']}º Tri/{c['year']}"
            out.append((q["request_id"], i, "ok", c["archive"], c["member"], c["line_no"], label, c["year"], c["quarter"], c["amount"]))
    return out


def brl(a):
    s = f"{abs(a):,.2f}".replace(",", "X").replace(".", ",").replace("X", ".")
    return ("-" if a < 0 else "") + "R$\u00a0" + s


def expense_report(history):
    out = []
    for r in history:
        if r[2] != "ok":
            continue
        period = None if r[8] is None else f"{r[8]}/{r[7]}"
        out.append((r[0], r[1], period, brl(r[9])))
    return out


HREF = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)')""", re.I | re.S)


def extract_links(pages):
    out = []
    for p in pages:
        hrefs = [m.group(1) if m.group(1) is not None else m.group(2) for m in HREF.finditer(p["html"])]
        kept = [h for h in hrefs if h != "" and h != "../" and not h.startswith("?")]
        out += [(p["crawl_id"], p["page_url"], i, h) for i, h in enumerate(kept, start=1)]
    return out


def resolve_links(pages):
    from urllib.parse import urljoin
    return [(*r, urljoin(r[1], r[3])) for r in extract_links(pages)]


def read_archives(archives):
    import io
    import zipfile
    lines, failures = [], []
    for a in archives:
        try:
            zf = zipfile.ZipFile(io.BytesIO(a["content"]))
            for info in zf.infolist():
                if not info.filename.lower().endswith(".csv"):
                    continue
                data = zf.read(info.filename)
                parts = data.split(b"\n")
                if parts and parts[-1] == b"":
                    parts = parts[:-1]
                lines += [(a["path"], info.filename, i, p) for i, p in enumerate(parts, start=1)]
        except Exception:
            failures.append(a["path"])
    return lines, failures


def parse_amounts(lines):
    rows, _, _ = read_ledger(lines)
    z = Decimal("0.00")
    return [(r["archive"], r["member"], r["line_no"], r["amount_raw"], br(r["amount_raw"]) or z,
             plain(r["amount_raw"]) or z, auto(r["amount_raw"]) or z, br(r["amount_raw"]) is not None) for r in rows]


def derive_period(lines):
    rows, _, _ = read_ledger(lines)
    out = []
    for r in rows:
        d = parse_date(r["raw_date"])
        out.append((r["archive"], r["member"], r["line_no"], r["raw_date"], d,
                    None if d is None else (d.month - 1) // 3 + 1, None if d is None else d.year))
    return out


def clean_registration(lines, registry):
    rows, _, _ = read_ledger(lines)
    out = set()
    for v in {r["registration_raw"] for r in rows if r["registration_raw"] is not None}:
        c = clean_reg(v)
        out.add(("ledger", v, c, c.rjust(6, "0") if len(c) < 6 else c, bool(re.fullmatch(r"[0-9]+", c))))
    for v in {r["registro_operadora"] for r in registry if r["registro_operadora"] is not None}:
        c = v.replace('"', "").strip()
        out.add(("registry", v, c, c.rjust(6, "0") if len(c) < 6 else c, bool(re.fullmatch(r"[0-9]+", c))))
    return list(out)


def match_registrations(lines, registry):
    rows, _, _ = read_ledger(lines)
    keys = registry_keys(registry)
    counts = {}
    for r in rows:
        if r["registration_raw"] is not None:
            counts[r["registration_raw"]] = counts.get(r["registration_raw"], 0) + 1
    out = []
    for raw, n in counts.items():
        reg = clean_reg(raw)
        hit, probe, key = None, None, None
        for i, p in enumerate(probes(reg), start=1):
            if p in keys:
                hit, probe, key = keys[p], i, p
                break
        out.append((raw, reg, probe, key, hit["cnpj"] if hit else None, hit["razao_social"] if hit else None, n))
    return out


def row_counts(lines, claims, dim, fact):
    rows, _, meta = read_ledger(lines)
    per = {}
    for r in rows:
        per[(r["archive"], r["member"])] = per.get((r["archive"], r["member"]), 0) + 1
    out = [("read", f"{a}::{m}", per.get((a, m), 0)) for (a, m) in meta]
    out += [("written", "expenses", len(claims)), ("loaded", "dim_insurer", len(dim)), ("loaded", "fact_expense", len(fact))]
    return out


def file_scorecard(lines, claims):
    rows, bad, meta = read_ledger(lines)
    out = []
    for (a, m), v in meta.items():
        cl = [c for c in claims if (c["archive"], c["member"]) == (a, m)]
        out.append((a, m, v["encoding"], v["header"], v["usable"], v["lines"],
                    sum(1 for b in bad if (b["archive"], b["member"]) == (a, m)),
                    sum(1 for r in rows if (r["archive"], r["member"]) == (a, m)),
                    len(cl), sum(c["quarter"] is None for c in cl), sum(not c["amount_parsed"] for c in cl),
                    sum(c["amount"] < 0 for c in cl), sum(c["_probe"] is None for c in cl),
                    sum((c["amount"] for c in cl), Decimal("0.00"))))
    return out


def upsert(registry):
    base = {d[1]: d for d in load_dim(clean_registry(registry))}
    upd = {d[1]: d for d in load_dim(clean_registry(registry, "Relatorio_cadop_atualizacao.csv"))}
    out = []
    for k in set(base) | set(upd):
        if k not in base:
            out.append((*upd[k], "inserted"))
        elif k not in upd:
            out.append((*base[k], "unchanged"))
        else:
            out.append((*upd[k], "updated" if upd[k] != base[k] else "unchanged"))
    return out


def latest_archives(pages, root="/dados/contabeis/", n=3):
    from urllib.parse import urljoin, urlparse
    links = extract_links(pages)
    out = []
    for crawl in {p["crawl_id"] for p in pages}:
        plinks = [l for l in links if l[0] == crawl]
        roots = [l for l in plinks if urlparse(l[1]).path == root]
        years, seen = [], set()
        for l in roots:
            if re.fullmatch(r"[0-9]{4}/?", l[3]):
                url = l[1] + l[3].rstrip("/") + "/"
                if url not in seen:
                    seen.add(url)
                    years.append((l[3], url))
        cands = []
        for yh, url in sorted(years, key=lambda y: y[1], reverse=True):
            files = sorted((l[3] for l in plinks if l[1] == url and l[3].lower().endswith(".zip") and "t" in l[3].lower()), reverse=True)
            cands += [(yh, f, urljoin(url, f)) for f in files]
        out += [(crawl, i, *c) for i, c in enumerate(cands[:n], start=1)]
    return out


def pick_registry_file(pages, root="/dados/operadoras_ativas/"):
    from urllib.parse import urljoin, urlparse
    links = extract_links(pages)
    out = []
    for p in pages:
        if urlparse(p["page_url"]).path != root:
            continue
        hits = [l[3] for l in sorted(links, key=lambda l: l[2]) if l[0] == p["crawl_id"] and l[1] == p["page_url"]
                and any(x in l[3].lower() for x in ("csv", "zip")) and any(x in l[3].lower() for x in ("cadop", "relatorio"))]
        name = hits[0] if hits else "Relatorio_cadop.csv"
        out.append((p["crawl_id"], name, urljoin(p["page_url"], name), not hits))
    return out


def identity_components(registry, claims):
    def reg_node(c):
        return None if c is None else "reg:" + (c.rjust(6, "0") if len(c) < 6 else c)

    def tax_node(c):
        d = digits(c)
        return "cnpj:" + d if d is not None and len(d) == 14 else None

    nodes, edges = set(), []
    for r in registry:
        a = reg_node(None if r["registro_operadora"] is None else r["registro_operadora"].replace('"', "").strip())
        b = tax_node(r["cnpj"])
        nodes |= {x for x in (a, b) if x}
        if a and b:
            edges.append((a, b))
    for c in claims:
        a = reg_node(c["registration"])
        if a:
            nodes.add(a)
        if c["_cnpj_raw"] is not None:
            b = tax_node(c["_cnpj_raw"])
            if b:
                nodes.add(b)
                if a:
                    edges.append((a, b))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = []
    for members in groups.values():
        comp = min(members)
        for n in members:
            t, v = n.split(":", 1)
            out.append((t, v, comp, len(members)))
    return out


def quarter_coverage(fact, dim):
    idx = [f["year"] * 4 + f["quarter"] - 1 for f in fact]
    lo, hi = min(idx), max(idx)
    seen = {}
    for f in fact:
        if f["cnpj"] is not None:
            seen.setdefault(f["cnpj"], set()).add(f["year"] * 4 + f["quarter"] - 1)
    out = []
    for d in dim:
        s = seen.get(d[1], set())
        missing = [f"{q // 4}-Q{q % 4 + 1}" for q in range(lo, hi + 1) if q not in s]
        out.append((d[1], d[2], hi - lo + 1, len(s), missing))
    return out
