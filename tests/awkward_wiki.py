"""Generate a small random wiki covering the edge cases that the schemas allow.

Texts are synthetic and deliberately malformed. Values are drawn from small pools, so ties,
duplicates, cycles, nulls and dangling foreign keys are all common.
"""

import json
import random
from pathlib import Path

from tests.wiki_builder import WikiBuilder, at
from wikiops import conventions as wiki_names
from wikiops.conventions import (
    CATEGORY,
    DRAFT,
    MAIN,
    PROJECT,
    TALK,
    TEMPLATE,
    USER,
    USER_TALK,
)

DO_NOT_ARCHIVE_MARKER = "<!-- [[User:DoNotArchiveUntil]] x -->{{User:ClueBot III/DoNotArchiveUntil|17}}<!-- y -->"
USERS = ["Ada", "ada", "Bo Li", 'Cy "C"', "Dé", "Ed\\", "Flo"]
TITLE_STEMS = [
    "Café",
    "Box",
    "UK_rail",
    "Straße",
    "A_b",
    "AB",
    "Oak",
    "\U0001d11e",
    "Ａ",
]
TITLE_FORMATS = [
    "{}",
    "{}s",
    "The_{}",
    "{}_(disambiguation)",
    "List_of_{}",
    "{}x",
    "{},_Jo",
    "Jo_{}",
]
MISSPELLINGS = [
    ("Bxo", "box"),
    ("ÉÉx", "ééy"),
    ("\U0001d11ex\U0001d11e", "x"),
    ("Oa", "Oaken"),
]
TOPICS = [f"Topic_{n}" for n in range(14)] + [
    "A_b",
    "AB",
    "Aircraft",
    "PAGES",
    "Pages_with_maps",
]

DRAFT_FRAGMENTS = [
    *["[[Category:A]]", "[[category:B|b]]\n"] * 3,
    *(
        "[[Category:Drafty]]",
        "[[Category:Old drafts]]",
        "[[:Category:C]]",
        "[[Category:{x}]]",
    ),
    *(
        "{{Draftcat|",
        "{{draft cats|[[Category:D]] $1 \\}}",
        "}}",
        "[[Category:",
        "]",
        "]]",
    ),
    *("\n", "\r\n", "\N{LINE SEPARATOR}", "\x85", " ", "é", "\x01", "\x02"),
]
STUB_FRAGMENTS = [
    *(
        "{{Stub",
        "|name=",
        "| NAME\n=\xa0",
        "|names=",
        "Old",
        " ",
        "}}",
        "|",
        "\x85",
        "$1",
    ),
    "{{subst:FULLPAGENAME}}",
]
NOTICEBOARD_FRAGMENTS = [
    *(
        f"== {heading} ==\n{{{{DR case status|open}}}}\n{DO_NOT_ARCHIVE_MARKER}\n"
        for heading in ("A", "a", "")
    ),
    *(
        f"== {heading} ==\n{{{{dr case status|Closed}}}}\n{DO_NOT_ARCHIVE_MARKER}"
        for heading in ("A", "B == C")
    ),
    *(
        "== D ==\n{{DR case status|rejected}} x\n",
        "== E ==\r\n{{DR case status|fail}}\n",
    ),
    *(DO_NOT_ARCHIVE_MARKER, f"\n{DO_NOT_ARCHIVE_MARKER}", "\n", "\n", "words"),
]
TRUSTED_LIST_LINES = [
    *("* {{user2|" + user + "}}" for user in USERS[:4]),
    "Dé",
    "",
    "* {{user2|Flo}} new",
]
NOTES = ["call", "0", "", 0, 7, False, True, None, 'a "b"\n', [1], {"b": 1, "a": None}]


def random_text(rng: random.Random, fragments: list[str], max_fragments: int) -> str:
    return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))


class _EdgeCaseWikiGenerator:
    def __init__(self, folder: Path, seed: int):
        self.wiki = WikiBuilder(folder)
        self.chance = random.Random(seed)
        self.pick = self.chance.choice
        self.titles = [
            fmt.format(stem) for stem in TITLE_STEMS for fmt in TITLE_FORMATS
        ]
        self.titles += ["CAFE", "Strasse", "Main_Page", "Bad#title", "x" * 256]
        self.user_ids = [self.wiki.new_id() for _ in range(9)]
        self.actors, self.pages, self.history = [], [], {}

    def rarely_null(self, value):
        return None if self.chance.random() < 0.06 else value

    def time(self, first_day: int, last_day: int):
        day = self.chance.randint(first_day, last_day)
        hour = self.pick([0, 12])
        return at(days=day, hours=hour, microseconds=self.pick([-1, 0, 0, 1]))

    def schedule(self) -> str:
        dates = [
            f"2024-01-{day}" for day in ("09", 12, 14, 15, 15, 15, 16, 17, 32, "15 ")
        ]
        entries = [[self.pick(dates), self.pick(NOTES)] for _ in range(14)]
        entries += self.chance.sample(
            [None, "2024-01-15", [], ["2024-01-15"], {"0": "x"}], 2
        )
        self.chance.shuffle(entries)
        text = json.dumps(entries, indent=self.pick([None, 1]))
        return self.pick([text] * 16 + [text + "]", text[:-1] + ",]", "", "null"])

    def name_list(self) -> str:
        current = ["autopatrol list"] * 2
        legacy = ["whitelist"] * 2
        unclosed = ["whitelist", ""]
        start, end = self.pick([current] * 6 + [legacy, unclosed])
        lines = self.chance.choices(TRUSTED_LIST_LINES, k=self.chance.randint(0, 5))
        return "\n".join([f"é <!-- {start} start -->", *lines, f"<!-- {end} end -->"])

    def text(self, namespace: int, title: str, is_redirect: int) -> str | None:
        if is_redirect:
            prefix = self.pick(["#REDIRECT [["] * 8 + ["#redirect[[", " #REDIRECT [["])
            text = (
                prefix
                + self.pick([*self.titles, "Gone"])
                + self.pick(["]]", "#s]]", "|", ""])
            )
        elif title.endswith(".json"):
            text = self.schedule()
        elif title.startswith(wiki_names.TRUSTED_LIST_PAGE):
            text = self.name_list()
        elif title.startswith(wiki_names.NOTICEBOARD):
            text = random_text(self.chance, NOTICEBOARD_FRAGMENTS, 9)
        elif namespace in (USER, DRAFT, TEMPLATE):
            text = random_text(
                self.chance,
                STUB_FRAGMENTS if namespace == TEMPLATE else DRAFT_FRAGMENTS,
                9,
            )
        else:
            text = self.pick(
                ["", "é", "e\N{COMBINING ACUTE ACCENT}", wiki_names.SANDBOX_BASELINE]
            )
        return self.rarely_null(text)

    def snippet(self, title: str) -> str | None:
        related_titles = [
            other for other in self.titles if other in title or title in other
        ]
        prefix = self.pick(["REDIRECT "] * 6 + ["redirect\xa0\n", "#REDIRECT ", ""])
        return self.rarely_null(
            prefix + self.pick(related_titles or [""]).replace("_", " ")
        )

    def add_editors(self) -> None:
        for name in USERS + USERS[2:5]:
            self.actors.append(self.wiki.new_id())
            self.wiki.add(
                "actor", self.actors[-1], self.pick([*self.user_ids, None]), name
            )
            groups = self.chance.choices(
                ["global-rollbacker"] * 2 + ["steward", None], k=3
            )
            self.wiki.add(
                "globaluser", self.wiki.new_id(), name, self.rarely_null(groups)
            )
        for user_id in self.user_ids[:6]:
            for group in self.chance.sample(
                ["sysop", "autoreviewer", "bot", "Sysop", "x"], 2
            ):
                self.wiki.add("user_groups", user_id, group)

    def page_names(self) -> list[tuple[int, str]]:
        users = [name.replace(" ", "_") for name in [*USERS, "Ada/notes", "Nobody"]]
        roots = (
            wiki_names.NOTICEBOARD,
            wiki_names.SANDBOX,
            wiki_names.TRUSTED_LIST_PAGE,
        )
        by_namespace = {
            MAIN: self.titles,
            TALK: self.titles[:6] + TOPICS[:3],
            USER: users + [user + wiki_names.SCHEDULE_SUBPAGE for user in users[1:]],
            USER_TALK: users[::2],
            PROJECT: [
                root + suffix
                for root in roots
                for suffix in ("", "/1", "/2", "/2/3", "s")
            ],
            TEMPLATE: [f"T{n}-stub" for n in range(16)],
            CATEGORY: [*TOPICS[1:], wiki_names.CONTAINER_CATEGORIES, "Unused"],
            DRAFT: self.titles[:40],
            99: ["Elsewhere"],
        }
        return [(ns, title) for ns, titles in by_namespace.items() for title in titles]

    def add_page(self, namespace: int, title: str) -> None:
        page_id, parent_id = self.wiki.new_id(), None
        redirect_rate = {MAIN: 0.5, DRAFT: 0.1}.get(namespace, 0)
        is_redirect = int(self.chance.random() < redirect_rate and title != "Main_Page")
        self.history[page_id] = []
        for _ in range(
            self.chance.randint(1, 4) * (3 if namespace in (PROJECT, USER) else 1)
        ):
            text = self.text(namespace, title, is_redirect)
            actor = self.pick([*self.actors, None, 1])
            parent_id = self.wiki.revision(
                page_id, text, self.time(-9, -1), actor, parent_id
            )
            self.history[page_id].append(parent_id)
        latest_rev_id = self.rarely_null(parent_id) or self.wiki.new_id()
        self.pages.append((page_id, namespace, title, is_redirect))
        self.wiki.add(
            "wiki_page", page_id, namespace, title, is_redirect, latest_rev_id
        )

    def add_relations(
        self, page_id: int, namespace: int, title: str, target_ids: list[int]
    ) -> None:
        parents = [
            wiki_names.CONTAINER_CATEGORIES,
            wiki_names.DISAMBIGUATION_CATEGORIES,
        ]
        tracking_categories = [
            wiki_names.BROKEN_STUB_TEMPLATES,
            wiki_names.CATEGORIZED_DRAFTS,
        ] * 2
        categories = self.chance.choices(TOPICS, k=1 if namespace == CATEGORY else 4)
        categories += self.chance.choices(
            [*parents, *tracking_categories, wiki_names.ORPHANS], k=2
        )
        for category in dict.fromkeys(categories):
            link_type = self.pick(["page"] * 5 + ["subcat", "file", ""])
            self.wiki.categorize(page_id, category, link_type, self.time(-3, -1))
        link_count = self.pick([0, 1, 3, 12]) + 8 * (title == "Main_Page")
        linked_ids = self.chance.choices(target_ids, k=link_count)
        for target_id in dict.fromkeys(linked_ids):
            self.wiki.add(
                "pagelinks", page_id, self.pick([namespace, namespace, MAIN]), target_id
            )
        stub = f"T{self.pick(range(17))}-stub"
        self.wiki.add("templatelinks", page_id, namespace, TEMPLATE, stub)
        if self.chance.random() < 0.8:
            self.wiki.add(
                "templatelinks", page_id, namespace, TEMPLATE, "PleaseRemindMe"
            )
        tags = [
            {"tag_id": tag_id, "tag_value": self.snippet(title)}
            for tag_id in (None, 2, 9, 9)
        ]
        review = (
            self.pick([0, 0, 0, 1, 2, 3, 3, 4]),
            self.rarely_null(self.pick(self.user_ids)),
        )
        timestamps = (self.time(-46, -1), self.rarely_null(self.time(-20, -1)))
        is_flagged = int(self.chance.random() < 0.1)
        self.wiki.add(
            "pagetriage_page",
            page_id,
            *review,
            *timestamps,
            is_flagged,
            self.rarely_null(tags),
        )

    def add_polls(self, page_id: int) -> None:
        revisions = [*self.history[page_id] * 3, 1]
        for minute in self.chance.sample(
            [*range(0, 300, 15), 31, 59], self.pick([1, 4, 9])
        ):
            revision_pair = (
                self.rarely_null(self.pick(revisions)),
                self.pick(revisions),
            )
            self.wiki.poll(
                page_id,
                *revision_pair,
                self.pick([0, 0, 0, -3, None]),
                at(minutes=-minute),
            )

    def add_events(
        self, page_id: int, namespace: int, title: str, is_redirect: int
    ) -> None:
        revisions = list(self.history.get(page_id, [None]))
        event_time = self.time(0, 2)
        for _ in range(self.pick([0, 0, 1, 3, 7])):
            event_type = self.pick(["edit"] * 8 + ["new", "delete", "log"])
            event_time += at(minutes=self.pick([0, 1, 15, 15, 16, 720])) - at()
            parent_id = self.pick([revisions[-1]] * 8 + revisions)
            revisions.append(
                self.rarely_null(self.pick([self.wiki.new_id()] * 9 + [parent_id]))
            )
            event = (self.wiki.new_id(), event_time, event_type, page_id)
            page_name = (self.pick([namespace] * 12 + [MAIN]), title)
            snippet = self.snippet(title) if is_redirect else None
            payload = (
                self.pick([*USERS, None]),
                snippet,
                self.text(namespace, title, is_redirect),
            )
            self.wiki.add(
                "recentchanges", *event, *page_name, revisions[-1], parent_id, *payload
            )

    def build(self) -> WikiBuilder:
        self.add_editors()
        names = self.page_names()
        for name in names:
            self.add_page(*name)
        target_ids = []
        for name in [*names[:90], *names[:8], (MAIN, "Gone"), (99, "Elsewhere")]:
            target_ids.append(self.wiki.new_id())
            self.wiki.add("linktarget", target_ids[-1], *name)
        missing_pages = [
            (self.wiki.new_id(), ns, "Vanished", 0) for ns in (MAIN, USER, DRAFT)
        ]
        for page in self.pages + missing_pages:
            self.add_relations(*page[:3], [*target_ids, 1])
            self.add_events(*page)
        for title, target in MISSPELLINGS:
            self.wiki.redirect(title, target, self.pick(self.actors))
        for page_id in list(self.history)[:40]:
            self.add_polls(page_id)
        for log in (
            self.wiki.tables["pending_changes"],
            self.wiki.tables["recentchanges"],
        ):
            log += self.chance.choices(log, k=len(log) // 5)
            self.chance.shuffle(log)
        return self.wiki


def build_edge_case_wiki(folder: Path, seed: int) -> WikiBuilder:
    return _EdgeCaseWikiGenerator(folder, seed).build()
