"""Synthetic labelled pages in common layouts, for pretraining the content extraction model.

Pages are randomly assembled from typical site components, which are marked up with semantic tags,
descriptive class names or neither. The text is filler, since the model uses no lexical features.
"""

from random import Random

from vitalsieve.llm.page_tree import LABEL_ATTRIBUTE

CONTENT = "content"
BOILERPLATE = "boilerplate"


def generate_training_pages(count: int, seed: int = 0) -> list[str]:
    """Generate ``count`` pages with the article labelled as content and the rest as boilerplate."""
    rng = Random(seed)
    return [_SyntheticSite(rng).page() for _ in range(count)]


class _SyntheticSite:
    def __init__(self, rng: Random):
        self._random = rng
        self._naming = rng.choice(["tags", "tags", "classes", "classes", "none"])
        self._paragraph = rng.choice(["<p>{}</p>"] * 3 + ["<div>{}</div>"])

    def page(self) -> str:
        if self._random.random() < 0.12:
            return f'<body {LABEL_ATTRIBUTE}="{CONTENT}">{self._bare_article()}</body>'
        top_section = self._some(
            self._header, self._menu, self._notice, self._advert, self._sidebar
        )
        side_section = self._some(
            self._comments, self._sidebar, self._form, self._advert, self._box
        )
        main_section = self._some(self._menu) + self._article() + side_section
        if self._random.random() < 0.4:
            main_section = self._part("main", "main", main_section)
        body = (
            top_section
            + main_section
            + self._some(self._comments, self._notice)
            + self._footer()
        )
        for _ in range(self._random.randrange(3)):
            body = f"<div>{body}</div>"
        if self._random.random() < 0.15:
            misleading_wrappers = [
                "<form>{}</form>",
                '<div class="sidebar-layout">{}</div>',
            ]
            body = self._random.choice(misleading_wrappers).format(body)
        return body

    def _bare_article(self) -> str:
        """Generate article text with no container element, optionally between a menu and a footer."""
        text = self._remark() + self._some(*[self._block] * 6)
        if self._naming == "none":
            return self._random.choice([text, self._remark()])
        return f"{self._menu()}<h1>{self._words(1, 10)}</h1>{text}{self._footer()}"

    def _article(self) -> str:
        headline = f"<h1>{self._words(1, 10)}</h1>"
        wrapped_headline = (
            f"<header>{headline}</header>" if self._naming == "tags" else headline
        )
        headline = self._random.choice([headline] * 5 + [wrapped_headline, ""])
        blocks = [
            self._block() for _ in range(self._random.choice([1, 1, 2, 4, 8, 16]))
        ]
        for builder in (
            self._advert,
            self._menu,
            self._sidebar,
            self._comments,
            self._form,
        ):
            is_recognisable = self._naming != "none" or builder in (
                self._menu,
                self._form,
            )
            if is_recognisable and self._random.random() < 0.15:
                blocks.insert(self._random.randint(1, len(blocks)), builder())
        if self._random.random() < 0.15:
            blocks.append(
                f'<div {LABEL_ATTRIBUTE}="{BOILERPLATE}">{self._links()}</div>'
            )
        body = self._random.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        tag, class_name = self._random.choice(
            [("article", "post")] * 3 + [("main", "content")]
        )
        body = body.format("".join(blocks))
        if headline.startswith("<h1>") and self._random.random() < 0.15:
            return self._part(
                "div",
                "",
                headline + self._part(tag, class_name, body, CONTENT),
                CONTENT,
            )
        return self._part(tag, class_name, headline + body, CONTENT)

    def _block(self) -> str:
        short = self._words(1, 8)
        long = self._words(10, 90)
        paragraphs = [
            *map(
                self._paragraph.format, [short, long, f"{long} {self._link()} {short}"]
            )
        ]
        other_blocks = [
            f"<h2>{short}</h2>",
            f"<h3>{short}</h3>",
            f"<pre>{long}</pre>",
            f"<p>{self._link()}</p>",
            f"<p>{short} {self._link()}</p>",
            f"<blockquote><p>{long}</p></blockquote>",
            f"<ul><li>{short}</li><li>{self._words(2, 30)}</li></ul>",
            f"<ol><li>{short}</li><li>{short}</li></ol>",
            f"<table><tr><th>{short}</th><td>{short}</td></tr></table>",
            f"<figure><figcaption>{short}</figcaption></figure>",
        ]
        return self._random.choice(
            paragraphs if self._random.random() < 0.7 else other_blocks
        )

    def _header(self) -> str:
        title_template = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<p>{}</p>", "{}"]
        )
        inner_html = title_template.format(
            self._link() if self._naming == "none" else self._words(1, 5)
        )
        return self._part("header", "header", inner_html + self._some(self._menu))

    def _menu(self) -> str:
        return self._part("nav", "menu", self._links())

    def _sidebar(self) -> str:
        teaser = self._part(
            "article", "post", f"<h3>{self._link()}</h3>{self._remark()}"
        )
        inner_html = self._random.choice(
            [self._links(), self._links() + self._remark(), teaser * 2]
        )
        return self._part(
            "aside", "sidebar", f"<h3>{self._words(1, 3)}</h3>{inner_html}"
        )

    def _comments(self) -> str:
        comments = [
            f"<div>{self._words(1, 3)}</div><p>{self._words(3, 90)}</p>"
            for _ in range(self._random.randint(1, 6))
        ]
        tag, class_name = self._random.choice(
            [("article", "comment"), ("div", "comment"), ("div", "")]
        )
        inner_html = "".join(
            self._part(tag, class_name, comment) for comment in comments
        )
        return self._part(
            "div", "comments", f"<h2>{self._words(1, 2)}</h2>{inner_html}"
        )

    def _box(self) -> str:
        return self._part("div", "", self._remark())

    def _notice(self) -> str:
        return self._part("div", "notice", self._remark() + self._some(self._button))

    def _advert(self) -> str:
        return self._part(
            "div", "ad", self._random.choice([self._remark(), self._link()])
        )

    def _footer(self) -> str:
        return self._part("footer", "footer", self._some(self._links) + self._remark())

    def _form(self) -> str:
        return f'<form {LABEL_ATTRIBUTE}="{BOILERPLATE}">{self._remark()}{self._button()}</form>'

    def _button(self) -> str:
        return f"<button>{self._words(1, 2)}</button>"

    def _remark(self) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(self._words(3, 40))

    def _links(self) -> str:
        links = [self._link() for _ in range(self._random.randint(3, 6))]
        list_html = f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return self._random.choice([list_html, " ".join(links)])

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, 4)}</a>'

    def _part(
        self, tag: str, class_name: str, inner_html: str, label: str = BOILERPLATE
    ) -> str:
        tag = tag if self._naming == "tags" else "div"
        class_name = class_name if self._naming != "none" and tag == "div" else ""
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{label}">{inner_html}</{tag}>'

    def _some(self, *builders) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < 0.45
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return "word " * self._random.randint(min_words, max_words)
