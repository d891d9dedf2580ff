"""Plain-Python versions of the cleaning and labelling rules, used to check the Spark jobs row by row."""

import ast
import datetime
import hashlib
import html
import re

from ludica.functions.pages import page_fields

MONTHS = {m: i + 1 for i, m in enumerate(["January", "February", "March", "April", "May", "June", "July",
                                          "August", "September", "October", "November", "December"])}


def posted(text):
    if not isinstance(text, str):
        return None
    m = re.fullmatch(r"Posted ([A-Za-z]+) (\d{1,2})(?:, (\d{4}))?\.", text)
    if not m or m.group(1) not in MONTHS:
        return None
    try:
        return datetime.date(int(m.group(3) or 2016), MONTHS[m.group(1)], int(m.group(2)))
    except ValueError:
        return None


def clean_text(text):
    return "".join(c for c in text if c.isalnum() or c.isspace() or c in "_':()")


def reviews(feed_rows):
    """{(line_no, pos): (user_id, item_id, posted, recommend, review, is_blank, raw)} and rejected lines."""
    rows, rejected = [], []
    for line_no, line in feed_rows:
        try:
            rec = ast.literal_eval(line)
        except Exception:
            rejected.append(line_no)
            continue
        if (not isinstance(rec, dict) or not isinstance(rec.get("user_id"), str)
                or not isinstance(rec.get("reviews"), list)
                or not all(isinstance(c, dict) for c in rec["reviews"])):
            rejected.append(line_no)
            continue
        for pos, r in enumerate(rec["reviews"]):
            def text(key):
                return r.get(key) if isinstance(r.get(key), str) else None
            flag = r.get("recommend") if isinstance(r.get("recommend"), bool) else None
            rows.append((line_no, pos, rec["user_id"], text("item_id"), text("posted"), flag, text("review")))
    best = {}
    for row in rows:
        key = (row[2], row[3], row[6])
        if key not in best or row[:2] < best[key][:2]:
            best[key] = row
    out = {}
    for line_no, pos, user, item, when, flag, raw in best.values():
        cleaned = clean_text(raw) if raw is not None else None
        item_id = int(item) if item is not None and re.fullmatch(r"[0-9]+", item) else None
        out[(line_no, pos)] = (user, item_id, posted(when), flag, cleaned,
                               cleaned is None or cleaned.strip() == "", raw)
    return out, sorted(rejected)


def labels(review_rows, lexicon, translations):
    """Sentiment per review key; ``lexicon`` maps term to (neg, neu, pos), ``translations`` sha to text."""
    out = {}
    for key, (_, _, _, _, _, blank, raw) in review_rows.items():
        if blank:
            out[key] = 1
            continue
        text = translations.get(hashlib.sha256(raw.encode("utf-8")).hexdigest(), raw)
        tokens = clean_text(text).lower().split()
        chunks = [tokens[i:i + 510] for i in range(0, len(tokens), 510)]
        scores = {0: [], 1: [], 2: []}
        for chunk in chunks:
            matched = [lexicon[t] for t in chunk if t in lexicon]
            if matched:
                for c in range(3):
                    scores[c].append(sum(m[c] for m in matched) / len(matched))
            else:
                scores[1].append(0.6)
        means = [round(sum(v) / len(v), 9) if v else None for v in scores.values()]
        known = [m for m in means if m is not None]
        out[key] = means.index(max(known)) if known else 1
    return out


def games(catalog_rows, columns, pages):
    def digits(s):
        return int(s) if isinstance(s, str) and re.fullmatch(r"[0-9]+", s) and int(s) < 2 ** 63 else None

    best = {}
    for row in catalog_rows:
        d = dict(zip(["line_no", *columns], row))
        if sum(v is not None for k, v in d.items() if k != "line_no") < 5:
            continue
        found = re.search(r"[0-9]+", d["url"] or "")
        i = digits(d["id"])
        if i is None and found:
            i = digits(found.group(0))
        if i is not None and (i not in best or d["line_no"] < best[i]["line_no"]):
            best[i] = d
    out = {}
    fields = ["title", "genres", "tags", "price", "release_date", "developer"]
    for i, d in best.items():
        if d["title"] is None and d["url"] is not None:
            segments = d["url"].split("/")
            if len(segments) >= 2:
                d["title"] = segments[-2].replace("_", " ").replace("  ", " ")
        for k in ["title", "url", "price", "release_date", "developer"]:
            if d[k] in ("", " ", "  "):
                d[k] = None
        soon = d["release_date"] is not None and d["release_date"].startswith("Soon")
        if any(d[k] is None for k in fields) or soon:
            found = page_fields(pages[d["url"]]) if d["url"] in pages else dict.fromkeys(fields)
            for k in fields:
                if d[k] is None or (k == "release_date" and soon):
                    d[k] = found[k]
        out[i] = (d["title"], d["url"], _unescape(d["genres"]), _unescape(d["tags"]), _price(d["price"]),
                  _date(d["release_date"]), d["developer"])
    return out


def _unescape(values):
    return [html.unescape(v) for v in values] if values is not None else None


def _price(text):
    if isinstance(text, float):  # from a stored page
        return text
    amounts = re.findall("[0-9]+[.][0-9]+|[0-9]+", text or "")
    if amounts and (text == amounts[0] or text.startswith("Starting")):
        return float(amounts[0])
    return 0.0


def _date(s):
    if s is None:
        return None
    for fmt in ["%Y-%m-%d", "%b %d, %Y", "%d %b, %Y", "%B %d, %Y", "%b %Y", "%B %Y", "%Y"]:
        try:
            return datetime.datetime.strptime(s, fmt).date()
        except ValueError:
            pass
    return None


def interactions(review_rows, labels_by_key, games_by_id, pages, url_prefix):
    """{(line_no, pos): (user_id, title, item_id, price, developer, labels, sentiment)}."""
    out = {}
    for key, (user, item, _, _, _, _, _) in review_rows.items():
        if item in games_by_id:
            title, _, genres, tags, price, _, developer = games_by_id[item]
        else:
            url = f"{url_prefix}{item}" if item is not None else None
            found = page_fields(pages[url]) if url in pages else dict.fromkeys(
                ["title", "genres", "tags", "price", "developer"])
            title, genres, tags = found["title"], found["genres"], found["tags"]
            price, developer = found["price"], found["developer"]
        if title is None:
            continue
        labels = None if genres is None and tags is None else sorted(set((genres or []) + (tags or [])))
        if labels is None or developer is None:
            continue
        out[key] = (user, title, item, 0.0 if price is None else price, developer, labels, labels_by_key[key])
    return out
