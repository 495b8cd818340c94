"""Synthetic text and web page generators for the tests."""

import html
import re
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tabstat.frames import create_local_dataframe

SYLLABLES = {
    "en": "th er on an re ing ed nd ly wh",
    "de": "sch ein ung keit ach ber zu ä ö pf",
    "es": "ción ado ue ll ñ os ar mente ja í",
    "ru": "ст ов ни ко ра ый ще да жи ль",
}

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "place",
    "count",
    "position",
    "first",
    "copy",
    "size",
    "verdict",
    "stream",
    "a.b",
)


def prose(seed: int, n_words: int = 80, language: str = "en") -> str:
    """Generate sentences of random pseudo-words from the language's syllables."""
    rng = Random(f"{seed} {language}")
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_spam(seed: int) -> str:
    """Generate spam text that is all caps, symbol-heavy or repetitive."""
    words = prose(seed).split()
    return [
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(words),
        " ".join(words[:6] * 15),
    ][seed % 4]


def make_documents_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra collision-prone columns, each holding its own name."""
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        create_local_dataframe(spark, rows, schema)
        .selectExpr("*", *extra_columns, "map('a', 1) AS tags")
        .coalesce(3)
    )


def preserves_extra_columns(rows: Sequence) -> bool:
    """Return whether every row retains the extra columns added by ``make_documents_df``."""
    return all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    ) and all(row.tags == {"a": 1} for row in rows)


_MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"

# Handwritten templates, independent of the extractor's training grammar. Positional placeholders hold boilerplate.
LAYOUTS = {
    "plain": "<article><h1>{title}</h1>{body}</article>",
    "semantic": "<header><h2>Site</h2><p>{0}</p></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}"
    "</article><section id=comments><h3>Comments</h3><article><b>ann</b><p>{4}</p></article><article><b>bo</b>"
    "<p>{5}</p></article></section></main><aside><p>{3}</p></aside><footer>&copy; {1}</footer>",
    "named": "<div id=cookie-bar>{0}<button>OK</button></div><div class='page has-sidebar'><div class=topNav>{menu}"
    "</div><div class=post><h1>{title}</h1><div class=entry-content>{first}<div class=ad-slot>{1}</div>{rest}</div>"
    "</div><div class=sidebar><p>{3}</p>{menu}</div></div><div class=site-footer><p>{2}</p></div>",
    "opaque": "<div class=x1>{menu}</div><div class=x2><div class=x3><h1>{title}</h1>{body}</div><div class=x4>"
    "<h3>3 replies</h3><div class=x5><span>ann</span><p>{3}</p></div><div class=x5><span>bo</span><p>{4}</p></div>"
    "<div class=x5><span>cy</span><p>{5}</p></div></div></div><div class=x6>{0} <a href=/terms>Terms</a></div>",
    "bare": "<div><p>{0}</p><a href=/ok>Accept</a></div><div>{menu}</div><div><div><h2>{title}</h2>{body}</div>"
    "<div><h4>About</h4><p>{3}</p>{menu}</div></div><form><p>{1}</p><input><button>Send</button></form><div>{2}</div>",
    "table": "<table><tr><td colspan=2><a href=/>Site</a> | <a href=/map>Map</a><tr><td>{menu}<td><h1>{title}</h1>"
    "{body}<tr><td colspan=2><small>{0}</small></table>",
    "unclosed": "<nav>{menu}</nav><!-- <p>{2}</p> --><div class=ad>{0}</div><article><h1>{title}</h1>{unclosed}"
    "</article><footer>{1}",
}


def page(layout: str, seed: int, extra_html: str = "") -> tuple[str, str]:
    """Return an HTML page and its expected main text, with ``extra_html`` inserted after the first paragraph."""
    rng = Random(seed)
    title = prose(seed, 6)
    texts = [
        prose(seed * 100 + i, rng.choice([20, 40, 90] + [3] * i))
        for i in range(rng.randint(2, 6))
    ]
    blocks = [f"<p>{html.escape(text)}</p>" for text in texts]
    blocks[0] += extra_html
    texts[1:1] = re.sub("<[^>]*>", " ", extra_html).split()
    body = LAYOUTS[layout].format(
        *(prose(-seed * 10 - i, 12 if i < 3 else 50) for i in range(6)),
        menu=_MENU_HTML,
        title=title,
        body="\n".join(blocks),
        first=blocks[0],
        rest="".join(blocks[1:]),
        unclosed="".join(f"<p><b>{text}<br>" for text in texts),
    )
    head = f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{margin:0}}</style><script>s='</p>'</script>"
    return f"{head}</head><body>{body}", " ".join([title, *texts])
