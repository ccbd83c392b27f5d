"""Plain-Python versions of jobs, used only to cross-check the Spark jobs on small data."""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import duckdb

FORMATS = {"package.json", "package-lock.json", "yarn.lock", "requirements.txt", "poetry.lock"}


def norm(name: str) -> str:
    return re.sub(r"[-_.]+", "-", name).lower()


def table(folder: str, name: str, columns: str = "*"):
    con = duckdb.connect()
    cur = con.execute(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _binary(body: str) -> bool:
    return re.search(r"[\x00-\x08\x0b\x0c\x0e-\x1f]", body) is not None


def parse_manifest(path: str, body: str):
    """(format, deps or None when unreadable); deps are (name, spec, version) tuples."""
    fmt = path.rsplit("/", 1)[-1]
    if fmt not in FORMATS:
        return fmt, None
    if fmt in ("package.json", "package-lock.json"):
        try:
            doc = json.loads(body)
        except ValueError:
            return fmt, None
        if not isinstance(doc, dict):
            return fmt, None
        out = []
        if fmt == "package.json":
            for section in ("dependencies", "devDependencies", "peerDependencies", "optionalDependencies"):
                entries = doc.get(section)
                if isinstance(entries, dict):
                    for name, spec in entries.items():
                        spec = spec if isinstance(spec, str) else json.dumps(spec)
                        exact = re.fullmatch(r"\d+\.\d+\.\d+(-[0-9A-Za-z.-]+)?(\+[0-9A-Za-z.-]+)?", spec)
                        out.append((name, spec, spec if exact else None))
            return fmt, out
        if isinstance(doc.get("packages"), dict):
            for key, meta in doc["packages"].items():
                if key == "" or not isinstance(meta, dict) or not isinstance(meta.get("version"), str):
                    continue
                name = key.split("node_modules/")[-1]
                out.append((name, meta["version"], meta["version"]))
            return fmt, out

        def walk(deps):
            if not isinstance(deps, dict):
                return
            for name, meta in deps.items():
                if isinstance(meta, dict):
                    version = meta.get("version") if isinstance(meta.get("version"), str) else None
                    out.append((name, version, version))
                    walk(meta.get("dependencies"))

        walk(doc.get("dependencies"))
        return fmt, out
    if _binary(body):
        return fmt, None
    text = body.replace("\r\n", "\n")
    if fmt == "yarn.lock":
        out = []
        blocks, current = [], None
        for line in text.split("\n"):
            if line and not line[0].isspace():
                current = [line]
                blocks.append(current)
            elif current is not None:
                current.append(line)
        for block in blocks:
            head = block[0].rstrip()
            if not head.endswith(":") or head.startswith("#") or head == "__metadata:":
                continue
            specs = [s.strip().strip('"') for s in head[:-1].strip().strip('"').split(",")]
            if any("@workspace:" in s for s in specs):
                continue
            first = specs[0]
            at = first.rfind("@")
            name = first[:at] if at > 0 else first
            version = None
            for line in block[1:]:
                m = re.match(r'^\s+version:?\s+"?([^"]*?)"?\s*$', line)
                if m:
                    version = m.group(1)
                    break
            out.append((name, version or None, version or None))
        return fmt, out
    if fmt == "requirements.txt":
        out = []
        joined = re.sub(r"\\\n", " ", text)
        for line in joined.split("\n"):
            line = re.sub(r"(^|\s)#.*$", "", line).strip()
            if not line or line[0] in "-./" or "://" in line:
                continue
            m = re.match(r"[A-Za-z0-9._-]+", line)
            if not m:
                return fmt, None
            rest = line[m.end():]
            rest = re.sub(r"^\s*\[[^\]]*\]", "", rest).split(";")[0]
            rest = re.sub(r"--hash[=\s]\S*", "", rest)
            spec = re.sub(r"\s+", "", rest) or None
            version = spec[2:] if spec and re.fullmatch(r"==[^=,*]+", spec) else None
            out.append((norm(m.group(0)), spec, version))
        return fmt, out
    out = []
    tables = re.split(r"\n(?=\[)", text)
    for t in tables:
        if t.split("\n", 1)[0].rstrip() != "[[package]]":
            continue
        name = re.search(r"""(?m)^name\s*=\s*["']([^"'\n]*)["']""", t)
        version = re.search(r"""(?m)^version\s*=\s*["']([^"'\n]*)["']""", t)
        v = (version.group(1) if version else "") or None
        out.append((norm(name.group(1) if name else ""), v, v))
    return fmt, out


ECO = {"package.json": "npm", "package-lock.json": "npm", "yarn.lock": "npm",
       "requirements.txt": "PyPI", "poetry.lock": "PyPI"}


def dependencies(folder: str):
    rows, readable = [], {}
    for m in table(folder, "manifests"):
        fmt, deps = parse_manifest(m["path"], m["body"])
        if deps is None:
            continue
        readable[m["manifest_id"]] = fmt
        for name, spec, version in deps:
            rows.append((m["manifest_id"], fmt, ECO[fmt], name, spec, version))
    return rows, readable


def latest_docs(folder: str, kind: str, per_registry: bool = True):
    best = {}
    for d in table(folder, "registry_docs"):
        if d["kind"] != kind:
            continue
        key = (d["registry"], d["package_name"]) if per_registry else d["package_name"]
        rank = (d["fetched_at"], d["doc_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, d)
    return [v[1] for v in best.values()]


def maven_versions(folder: str):
    out = set()
    for d in latest_docs(folder, "maven_metadata"):
        try:
            root = ET.fromstring(d["body"])
        except ET.ParseError:
            continue
        for v in root.findall("./versioning/versions/version"):
            if v.text is not None:
                out.add((d["registry"], "Maven", d["package_name"], v.text))
    return out


def pypi_simple_versions(folder: str):
    out = set()
    for d in latest_docs(folder, "pypi_simple"):
        for name in re.findall(r"<a\b[^>]*>([^<]*)</a>", d["body"]):
            name = name.strip()
            if name.endswith(".whl"):
                parts = name.split("-")
                version = parts[1] if len(parts) > 1 else ""
            elif name.endswith(".tar.gz") or name.endswith(".zip"):
                base = name[: -len(".tar.gz")] if name.endswith(".tar.gz") else name[: -len(".zip")]
                version = base.rsplit("-", 1)[1] if "-" in base else ""
            else:
                continue
            if version:
                out.add((d["registry"], "PyPI", norm(d["package_name"]), version))
    return out


def current_items(folder: str):
    """(ecosystem, page_no, pos, item dict) of valid current pages."""
    latest = {}
    for p in table(folder, "feed_pages"):
        key = (p["ecosystem"], p["page_no"])
        if key not in latest or p["fetched_at"] > latest[key]["fetched_at"]:
            latest[key] = p
    out = []
    for (eco, no), p in latest.items():
        try:
            doc = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or "items" not in doc:
            continue
        items = doc["items"]
        if items is None:
            continue
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            out.append((eco, no, pos, item))
    return out


def group_counts(pairs):
    counts = defaultdict(set)
    for key, member in pairs:
        counts[key].add(member)
    return {k: len(v) for k, v in counts.items()}
