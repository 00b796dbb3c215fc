"""Documents applied one at a time to plain dictionaries, to compare the replays with."""

import json

LINKS = {"genre": ("genres", "id"), "country": ("production_countries", "iso_3166_1"), "spoken_language": ("spoken_languages", "iso_639_1"),
         "company": ("production_companies", "id"), "network": ("networks", "id")}
IMAGES = {"backdrops": "backdrop", "posters": "poster", "logos": "logo", "profiles": "profile"}


def read(body):
    """The document and its status, or None for a body that is no whole object."""
    try:
        doc = json.loads(body or "")
    except ValueError:
        return None, None
    return (doc, doc.get("status_code")) if isinstance(doc, dict) else (None, None)


def entries(doc, *path):
    for key in path:
        doc = (doc or {}).get(key)
    return doc or []


def title_credits(kind, doc):
    """Cast, crew and creators as (id_credit, id_person, display_order), later entries last."""
    out, orders, last = [], {}, 0
    for side in ("cast", "crew"):
        rows = entries(doc, "credits", side)
        people = [x.get("id") for x in rows]
        orders[side] = {p: people.index(p) + 1 for p in people}
        out += [[x.get("credit_id"), x.get("id"), orders[side][x.get("id")], side] for x in rows]
        last = orders[side][people[-1]] if people else last
    if kind != "series":
        return [tuple(x[:3]) for x in out]
    added, seen = [], set()
    created = entries(doc, "created_by")
    for creator in created:
        person = creator.get("id")
        if person in orders["crew"] and person not in seen:
            seen.add(person)
            added.append((creator.get("credit_id"), person, orders["crew"][person]))
    for row in out:
        if row[3] == "crew" and row[1] in seen:
            row[2] += 1
    if entries(doc, "credits", "crew"):
        last = out[-1][2]
    nowhere = [c for c in created if c.get("id") not in orders["crew"] and c.get("id") not in orders["cast"]]
    added += [(c.get("credit_id"), c.get("id"), last + i) for i, c in enumerate(nowhere, start=1)]
    return [tuple(x[:3]) for x in out] + added


class Catalogue:
    """Child rows by (relation, kind, owner, variant, child), credits by (kind, id) and list members by list."""

    def __init__(self, deletions=True):
        self.deletions, self.complete = deletions, set()
        self.rows, self.credits, self.created, self.pages, self.members = {}, {}, {}, {}, {}

    def drop(self, keep):
        self.rows = {k: v for k, v in self.rows.items() if keep(k)}

    def drop_credits(self, keep):
        self.credits = {k: v for k, v in self.credits.items() if keep(k, v)}

    def apply(self, kind, resource, id_, lang, page, body):
        doc, status = read(body)
        if id_ is None or id_ <= 0 or doc is None:
            return
        if status is not None and status > 1:
            if self.deletions and status == 34 and resource == "details" and kind != "list":
                self.drop(lambda k: k[1:3] != (kind, id_))
                self.drop_credits(lambda k, v: (k[0], v[0]) != (kind, id_) and ("person", v[1]) != (kind, id_))
                self.created.pop((kind, id_), None)
            return
        getattr(self, resource)(kind, id_, lang, page, doc)

    def details(self, kind, id_, lang, page, doc):
        if kind == "list":
            return self.list_page(id_, page, doc)
        if kind not in ("movie", "series", "person"):
            return
        self.created.setdefault((kind, id_), self.seq)
        if kind == "person":
            return self.filmography(id_, doc)
        for relation, (field, name) in LINKS.items():
            values = [x.get(name) for x in entries(doc, field)] if relation != "network" or kind == "series" else []
            if values:
                self.drop(lambda k: k[:3] != (relation, kind, id_))
            self.rows |= {(relation, kind, id_, "", str(v)): i for i, v in enumerate(values, start=1) if v is not None}
        listed = {(kind, credit): (id_, person, order) for credit, person, order in title_credits(kind, doc) if credit is not None}
        self.credits |= listed
        self.drop_credits(lambda k, v: (k[0], v[0]) != (kind, id_) or k in listed)

    def filmography(self, id_, doc):
        listed = set()
        for x in entries(doc, "combined_credits", "cast") + entries(doc, "combined_credits", "crew"):
            kind = {"movie": "movie", "tv": "series"}.get(x.get("media_type"))
            if kind and x.get("credit_id") is not None:
                key = (kind, x["credit_id"])
                listed.add(key)
                self.credits[key] = (x.get("id"), id_, self.credits.get(key, (None,) * 3)[2])
        self.drop_credits(lambda k, v: v[1] != id_ or k in listed)

    def keywords(self, kind, id_, lang, page, doc):
        found = [x.get("id") for x in entries(doc, "keywords" if kind == "movie" else "results")]
        if kind in ("movie", "series"):
            self.rows |= {("keyword", kind, id_, "", str(v)): i for i, v in enumerate(found, start=1) if v and v > 0}

    def images(self, kind, id_, lang, page, doc):
        paths = set()
        for field, name in IMAGES.items():
            for i, x in enumerate(entries(doc, field), start=1):
                if x.get("file_path"):
                    paths.add(x["file_path"])
                    self.rows[("image", kind, id_, name, x["file_path"])] = i
        self.drop(lambda k: k[:3] != ("image", kind, id_) or k[4] in paths)

    def videos(self, kind, id_, lang, page, doc):
        found = set()
        for i, x in enumerate(entries(doc, "results"), start=1):
            if x.get("id"):
                found.add(x["id"])
                self.rows[("video", kind, id_, x.get("iso_639_1") or "", x["id"])] = i
        self.drop(lambda k: k[:4] != ("video", kind, id_, lang) or k[4] in found)

    def translation(self, *document):
        pass

    def list_page(self, id_, page, doc):
        if page is None:
            return
        pages = self.pages.setdefault(id_, {})
        pages[page] = doc
        total = pages.get(1, {}).get("total_pages") if 1 in pages else 0
        total = 1 if total is None else total
        if total > 0 and all(p in pages for p in range(1, total + 1)):
            items = [x for p in range(1, total + 1) for x in entries(pages[p], "items")]
            self.members[id_] = {("movie" if x.get("media_type") == "movie" else "series", x["id"]): i
                                 for i, x in enumerate(items, start=1) if x.get("id") is not None}
            self.complete.add(id_)
        else:
            self.complete.discard(id_)

    def children(self):
        credits = {("credit", kind, title, "", credit): order for (kind, credit), (title, _, order) in self.credits.items()}
        return sorted(((*k, v) for k, v in (self.rows | credits).items()), key=repr)


def replayed(deliveries, catalogue=None):
    """All deliveries (as rows), each seq once, in order of seq."""
    catalogue = catalogue or Catalogue()
    for seq, r in sorted({r["seq"]: r for r in deliveries}.items()):
        catalogue.seq = seq
        catalogue.apply(r["kind"], r["resource"], r["id"], r["lang"], r["page"], r["body"])
    return catalogue
