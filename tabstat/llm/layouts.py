"""Synthetic labelled pages for training the extractor when a corpus has no annotations.

Each page is sampled from a grammar of common layouts and filled with placeholder text; the extractor uses only the
amount of text, not the words. A page may use semantic tags, descriptive class names, both or neither, so the model has
to learn the structure as well as the names. Section ids may be slugs of their headings and contain misleading cues.
"""

from collections.abc import Callable, Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabstat.llm.dom import CUE_WORDS

# The attribute that labels an element and its descendants as main content (1) or boilerplate (0).
MAIN_CONTENT_ATTRIBUTE = "data-main"


def generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Deterministically generate ``num_pages`` labelled pages in the column ``html``."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "html": pa.array(
                        map(compose_page, batch["id"].to_pylist()), pa.string()
                    )
                }
            )

    return spark.range(num_pages).mapInArrow(generate_batches, "html string")


def compose_page(seed: int) -> str:
    """Generate one labelled HTML page from ``seed``."""
    return _PageGenerator(Random(seed)).page()


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.pick = rng.choice
        self.count = rng.randint
        self.semantic, self.telling = self.pick([0, 0, 0.5, 1, 1]), self.pick(
            [0, 0, 0.5, 1, 1]
        )
        self.classes = self.chance(0.7)
        self.paragraph_words = self.pick([6, 20, 40, 40, 80])
        self.paragraph_tag = self.pick(["p"] * 6 + ["div", "div class=para", "br"])
        self.link_chance = self.pick([0, 0, 0.2, 0.6])
        self.anchors, self.lone_links = self.pick([0, 0, 0.5, 1]), self.pick(
            [0, 0, 0, 0.2]
        )
        self.stop = self.pick([". "] * 9 + [" "])
        self.openings: dict[str, str] = {}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, probability: float, generate: Callable[[], str]) -> str:
        return generate() if self.chance(probability) else ""

    def some(self, min_count: int, max_count: int, generate: Callable[[], str]) -> str:
        return "".join(generate() for _ in range(self.count(min_count, max_count)))

    def words(self, min_words: int = 1, max_words: int = 3) -> str:
        return " ".join(
            "lorem ipsum"[: self.count(2, 11)].replace(" ", "")
            for _ in range(self.count(min_words, max_words))
        )

    def prose(self, median_words: int = 14) -> str:
        length = max(round(6 * median_words * self.random.lognormvariate(0, 0.9)), 3)
        sentence = self.words(3, 16) + self.stop
        return (sentence * (length // len(sentence) + 1))[:length] + self.stop

    def link(self, max_words: int = 3) -> str:
        return f"<a href=/>{self.words(1, max_words)}</a> "

    def line(self, text: str, tags: str = "p div") -> str:
        tag = self.pick(tags.split())
        return f"<{tag}>{text}</{tag}>"

    def heading(self) -> str:
        return self.line(self.words(1, 5), "h2 h3 h4")

    def name_with(self, cue: str, extra_word_prob: float) -> str:
        words = [
            self.pick(CUE_WORDS[cue].split()),
            *self.maybe(extra_word_prob, lambda: self.words(1, 1)).split(),
        ]
        return "-".join(self.random.sample(words, len(words)))

    def anchored(self, content: str = "") -> str:
        """Generate a heading followed by ``content``, with a topic id on the heading or an enclosing element."""
        name = self.name_with(self.pick(list(CUE_WORDS)), 0.85)
        title = (
            name.replace("-", " ")
            if "-" not in name or self.chance(0.7)
            else self.words(1, 5)
        )
        tag = self.pick(["h2", "h3"])
        wrapper_tag = self.pick(
            ["section", "section", "div" if self.chance(0.5) else ""]
        )
        if content and wrapper_tag:
            return f"<{wrapper_tag} id={name}><{tag}>{title}</{tag}>{content}</{wrapper_tag}>"
        return f"<{tag} id={name}>{title}</{tag}>{content}"

    def headed_box(self, cue: str, content: str, tags: str) -> str:
        """Generate a boilerplate container with an optional heading, which its id may also match."""
        if self.chance(0.2 * self.telling):
            name = self.name_with(cue, 0.3)
            tag = self.pick(tags.split())
            return f"<{tag} id={name} {MAIN_CONTENT_ATTRIBUTE}=0><h3>{name}</h3>{content}</{tag}>"
        return self.box(
            f"headed {cue}", self.maybe(0.7, self.heading) + content, cue, tags, 0
        )

    def box(
        self,
        role: str,
        content: str,
        cue: str = "",
        tags: str = "div",
        label: int | None = None,
    ) -> str:
        """Wrap ``content`` in a container. Within a page, each role reuses the same tag and class or id."""
        if role not in self.openings:
            tag = self.pick(tags.split()) if self.chance(self.semantic) else "div"
            name = f"c{self.count(0, 999)}" if self.classes else ""
            attribute = "class"
            if cue and self.chance(self.telling):
                name = self.name_with(cue, 0.4)
                attribute = self.pick(["class", "class", "id"])
            self.openings[role] = (
                f"{tag} {attribute}={name}"
                if name and (tag == "div" or self.chance(0.5))
                else tag
            )
        start_tag = self.openings[role] + (
            "" if label is None else f" {MAIN_CONTENT_ATTRIBUTE}={label}"
        )
        return f"<{start_tag}>{content}</{start_tag.split()[0]}>"

    def wrapped(self, content: str, cues: tuple[str, ...] = ("",)) -> str:
        for _ in range(self.pick([0, 0, 0, 1, 1, 2])):
            content = self.box(
                f"wrapper {self.random.random()}", content, self.pick(cues)
            )
        return content

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.6):
            return f"<ul>{self.some(2, 7, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        separator = self.pick(["", "| "])
        return self.some(2, 8, lambda: self.link(max_words) + separator)

    def blurb(self, median_words: int = 14) -> str:
        text = self.prose(median_words) + self.maybe(0.4, self.link)
        return self.line(text, "p p div") if self.chance(0.5) else text

    def menu(self) -> str:
        return self.box("menu", self.links(), "chrome", "nav", 0)

    def form(self) -> str:
        fields = self.some(
            0, 2, lambda: f"<label>{self.words()}</label><input>"
        ) + self.line(self.words(), "button")
        content = self.maybe(0.3, self.heading) + self.maybe(0.6, self.blurb)
        content = (
            f"<form>{content}{fields}</form>"
            if self.chance(0.6)
            else f"{content}<form>{fields}</form>"
        )
        if self.chance(0.4):
            return f"<form {MAIN_CONTENT_ATTRIBUTE}=0>{content}</form>"
        return self.box("form", content, "form", "div section", 0)

    def header(self) -> str:
        name = self.line(
            self.link() if self.chance(0.5) else self.words(), "div div p h1 h2"
        )
        return self.box(
            "header",
            name + self.maybe(0.4, self.blurb) + self.maybe(0.6, self.menu),
            "header",
            "header",
        )

    def notice(self) -> str:
        buttons = self.some(0, 2, lambda: self.line(self.words(), "button"))
        return self.box(
            "notice", self.blurb(25) + buttons, "inset", "div div aside dialog", 0
        )

    def advert(self) -> str:
        content = (
            self.link(10)
            if self.chance(0.25)
            else self.maybe(0.2, lambda: self.line(self.words())) + self.blurb()
        )
        return self.box("advert", content, "advert", "div div aside", 0)

    def unseen(self) -> str:
        start_tag = self.pick(
            [
                "noscript",
                "template",
                "iframe",
                "button",
                "div hidden",
                "p hidden",
                "p class=ad",
            ]
        )
        content = self.prose() if start_tag.startswith("p") else self.blurb(30)
        return f"<{start_tag} {MAIN_CONTENT_ATTRIBUTE}=0>{content}</{start_tag.split()[0]}>"

    def related(self) -> str:
        def make_teaser() -> str:
            return self.box(
                "teaser",
                f"<{tag}>{self.link(8)}</{tag}><p>{self.prose(20)}</p>",
                "",
                "div article",
            )

        tag = self.pick(["h3", "h4", "div", "span"])
        items = self.links(8) if self.chance(0.6) else self.some(1, 5, make_teaser)
        return self.headed_box("inset", items, "div section aside")

    def sidebar(self) -> str:
        def make_about() -> str:
            content = self.maybe(0.7, self.heading) + self.some(
                1, 2, lambda: f"<p>{self.prose(40)}</p>"
            )
            return (
                self.box("about", content, "", "div section")
                if self.chance(0.5)
                else content
            )

        parts = self.some(
            1,
            2,
            lambda: self.pick(
                [
                    make_about,
                    make_about,
                    self.related,
                    self.links,
                    self.advert,
                    self.form,
                ]
            )(),
        )
        return self.box(
            "sidebar", self.maybe(0.4, make_about) + parts, "chrome", "aside", 0
        )

    def comments(self) -> str:
        def make_comment() -> str:
            author = self.link() if link_author else self.words()
            text = self.some(
                1,
                max_paragraphs,
                lambda: f"<{text_tag}>{self.prose(median_words)}</{text_tag}>",
            )
            content = (
                (f"<{author_tag}>{author}</{author_tag}> " if author_tag else "")
                + text
                + self.maybe(reply_prob, self.link)
            )
            return (
                f"<li>{content}</li>"
                if as_list
                else self.box("comment", content, "comments", "div article")
            )

        link_author = self.chance(0.4)
        as_list = self.chance(0.2)
        reply_prob = self.count(0, 1)
        max_paragraphs = self.count(1, 2)
        author_tag = self.pick(["div", "p", "span", "b", "h4", ""])
        text_tag = self.pick(["p", "p", "p", "div", "span"])
        median_words = self.pick([10, 25, 50, 90])
        thread = self.some(1, 9, make_comment)
        content = (f"<ol>{thread}</ol>" if as_list else thread) + self.maybe(
            0.3, self.form
        )
        return self.headed_box("comments", content, "div section")

    def footer(self) -> str:
        content = self.maybe(0.4, self.links) + self.some(
            1, 2, lambda: self.blurb(self.pick([8, 16, 40]))
        )
        return self.box("footer", content, "chrome", "footer")

    def paragraph(self) -> str:
        text = self.prose(self.paragraph_words) + self.maybe(
            self.link_chance, lambda: self.link(6) + self.prose(8)
        )
        tag = self.paragraph_tag
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag.split()[0]}>"

    def display(self) -> str:
        def make_table_row() -> str:
            return (
                f"<tr>{self.some(2, 3, lambda: self.line(self.words(1, 5), 'td'))}</tr>"
            )

        generators = [
            *[self.anchored if self.chance(self.anchors) else self.heading] * 2,
            lambda: self.line(
                self.some(
                    1, 5, lambda: self.line(self.prose(self.pick([4, 20])), "li")
                ),
                "ul ol",
            ),
            lambda: self.line(self.blurb(30), "blockquote pre"),
            lambda: f"<figure><img>{self.line(self.prose(8), 'figcaption')}</figure>",
            lambda: f"<table>{self.some(1, 3, make_table_row)}</table>",
        ]
        return self.pick(generators)()

    def article(self, headline: str) -> str:
        def make_block() -> str:
            make_inset = self.pick(
                [self.advert] * 2
                + [self.related, self.unseen, self.form, self.notice, self.sidebar]
            )
            link_paragraph = self.maybe(
                self.lone_links * (self.paragraph_tag == "p"),
                lambda: f"<p>{self.link(24)}</p>",
            )
            paragraphs = self.paragraph() + (
                link_paragraph and link_paragraph + self.paragraph()
            )
            return (
                paragraphs
                + self.maybe(display_prob, self.display)
                + self.maybe(inset_prob, make_inset)
            )

        def make_section() -> str:
            if self.chance(self.anchors):
                return self.anchored(self.some(1, self.pick([1, 3]), make_block))
            content = self.maybe(heading_prob, self.heading) + self.some(
                1, 4, make_block
            )
            return self.box("section", content, "content", "section") + self.maybe(
                inset_prob, self.advert
            )

        display_prob = self.pick([0, 0.15, 0.5])
        inset_prob = self.pick([0, 0, 0.1, 0.3])
        heading_prob = self.pick([0, 0.8, 1])
        if self.chance(0.3):
            intro = self.some(0, 2, make_block)
            body = (
                intro
                + self.some(1 if intro else 2, 4, make_section)
                + self.maybe(0.2, make_block)
            )
        else:
            body = self.some(1, self.pick([1, 3, 8, 8, 20]), make_block)
        body = self.maybe(display_prob / 3, self.display) + body
        body = (
            self.wrapped(self.box("body", body, "content", "div section"))
            if self.chance(0.4)
            else body
        )
        title = self.maybe(
            0.9,
            lambda: self.line(headline, "h1 h1 h1 h1 h2").replace(
                ">", f" {MAIN_CONTENT_ATTRIBUTE}=1>", 1
            ),
        )
        title = (
            self.box("title", title, "header", "header")
            if title and self.chance(0.15)
            else title
        )
        footer = self.maybe(
            0.15, lambda: self.box("share", self.links(1), "inset", "div footer", 0)
        )
        footer += self.maybe(0.1, self.comments)
        if self.chance(0.12):
            return title + self.box(
                "article", body + footer, "content", "article div", 1
            )
        return self.box(
            "article", title + body + footer, "content", "article article main", 1
        )

    def page(self) -> str:
        headline = self.words(1, 11)
        head = f"<title>{headline if self.chance(0.7) else self.count(0, 99)}</title>"
        if self.chance(0.04):
            self.paragraph_tag = (
                f"{self.pick(['p', 'p', 'div'])} {MAIN_CONTENT_ATTRIBUTE}=1"
            )
            unwrapped = self.maybe(
                0.5, lambda: f"<h1 {MAIN_CONTENT_ATTRIBUTE}=1>{headline}</h1>"
            ) + self.some(1, 6, self.paragraph)
            return (
                head
                + self.maybe(0.4, self.menu)
                + unwrapped
                + self.maybe(0.3, self.footer)
            )
        if self.chance(0.02):
            return f"<body {MAIN_CONTENT_ATTRIBUTE}=1>{self.pick([self.words, self.prose, self.paragraph, self.display])()}"

        noise_level = self.pick([0, 0.5, 1, 1, 1, 1])
        middle = self.maybe(0.2 * noise_level, self.menu) + self.maybe(
            0.3 * noise_level, self.advert
        )
        middle += self.maybe(0.96, lambda: self.wrapped(self.article(headline)))
        trailing_blocks = [
            self.maybe(prob * noise_level, generate)
            for prob, generate in ((0.3, self.related), (0.5, self.comments))
        ]
        trailing_blocks += [
            self.maybe(0.15 * noise_level, generate)
            for generate in (self.advert, self.form)
        ]
        middle += "".join(self.random.sample(trailing_blocks, len(trailing_blocks)))
        middle = (
            self.box("column", middle, "content", "main div")
            if self.chance(0.5)
            else middle
        )
        columns = [
            self.maybe(0.25 * noise_level, self.sidebar),
            middle,
            self.maybe(0.4 * noise_level, self.sidebar),
        ]
        if self.chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns if column),
                "</tr></table>",
            ]
        top = self.maybe(0.25 * noise_level, self.notice) + self.maybe(
            0.6 * noise_level, self.header
        )
        top += self.maybe(0.7 * noise_level, self.menu) + self.maybe(
            0.15 * noise_level, self.notice
        )
        bottom = self.maybe(0.9 * noise_level, self.footer) + self.maybe(
            0.15 * noise_level, self.notice
        )
        # Page-level wrappers often have names such as 'has-sidebar', and some sites wrap everything in a form.
        middle = self.wrapped("".join(columns), ("", "", "content", "chrome"))
        body = self.wrapped(
            top + middle + bottom + self.maybe(0.1, self.unseen), ("", "chrome")
        )
        return head + (f"<form>{body}</form>" if self.chance(0.03) else body)
