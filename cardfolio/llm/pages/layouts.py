"""Generate synthetic training pages with common site layouts, for use when no labelled pages are available.

Each page section's role is indicated by a semantic tag, by its attributes or not at all, so the classifier has to
learn from density and position as well as from tag and class names.
"""

from __future__ import annotations

import random
import string

from cardfolio.llm.pages.dom import ATTRIBUTE_ROLES, TAG_ROLES


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic = self._random.choice((0.0, 0.5, 1.0))
        self._named = self._random.choice((0.0, 0.9, 1.0, 1.0))
        self._wordiness = self._random.choice((4, 20, 60, 60, 200))
        self._paragraph_form = self._random.choice(
            ("<p>{}</p>",) * 8 + ("<div>{}</div>", "{}<br><br>")
        )
        self.main_text: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, make_fragment, max_count: int, min_count: int = 1) -> str:
        return "".join(
            make_fragment() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, max_words: int) -> str:
        """Generate filler text with a unique first word, so labelling can distinguish it from other text."""
        return "".join(
            self._random.choices(string.ascii_lowercase, k=5)
        ) + " words" * self._random.randrange(max_words)

    def _part(self, role: str, inner_html: str, announced: bool = False) -> str:
        if role in TAG_ROLES and self._chance(self._semantic):
            tag = TAG_ROLES[role].split()[0]
            return f"<{tag}>{inner_html}</{tag}>"
        if not (announced or self._chance(self._named)):
            return f"<div>{inner_html}</div>"
        tag = self._random.choice(("div", "div", "div", "section"))
        prefix = self._random.choice(("", "", "", "site-", "main-", "post-"))
        return f'<{tag} class="{prefix}{self._random.choice(ATTRIBUTE_ROLES[role].split())}">{inner_html}</{tag}>'

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.7):
            return f"<ul>{self._some(lambda: f'<li><a href=/>{self._words(max_words)}</a></li>', 9, 2)}</ul>"
        return self._some(lambda: f"<a href=/>{self._words(max_words)}</a> ", 7, 3)

    def _blurb(self, max_words: int = 25) -> str:
        template = self._random.choice(
            ("{}", "{}", "<p>{}</p>", "<p>{}</p><p>{}</p>", "{} <a href=/>{}</a>")
        )
        return template.format(self._words(max_words), self._words(4))

    def _comment(self) -> str:
        inner_html = f"<b>{self._words(2)}</b>{self._some(lambda: f'<p>{self._words(70)}</p>', 2)}"
        templates = (
            "<div>{}</div>",
            "<li>{}</li>",
            "<article>{}</article>",
            '<div class="comment-body">{}</div>',
        )
        return self._random.choice(templates[: 4 if self._named else 2]).format(
            inner_html
        )

    def _boilerplate(self, role: str, announced: bool = False) -> str:
        heading = f"<h3>{self._words(3)}</h3>" * self._chance(0.5)
        match role:
            case "hidden":
                return f"<div hidden>{self._blurb(60)}</div>"
            case "menu":
                inner_html = self._links()
            case "header":
                title_template = self._random.choice(
                    ("<h1>{}</h1>", "<a href=/>{}</a>", "<div>{}</div>")
                )
                inner_html = title_template.format(self._words(3)) + self._boilerplate(
                    "menu"
                ) * self._chance(0.6)
            case "sidebar":
                inner_html = heading + self._random.choice(
                    (self._links(10), self._blurb(60), self._comment())
                )
            case "form":
                inner_html = f"{heading}{self._blurb()}<label>{self._words(2)}</label><button>{self._words(2)}</button>"
            case "comments":
                inner_html = heading + self._some(self._comment, 8)
            case _:
                inner_html = self._blurb() + self._links() * self._chance(0.2)
        return self._part(role, inner_html, announced)

    def _maybe(self, probability: float, *roles: str, announced: bool = False) -> str:
        return "".join(
            self._boilerplate(role, announced)
            for role in roles
            if self._chance(probability)
        )

    def _main(self, template: str, max_words: int) -> str:
        self.main_text.append(self._words(max_words))
        return template.format(self.main_text[-1])

    def _paragraph(self) -> str:
        inline_templates = ("{} ", "<b>{}</b> ", "<a href=/>{}</a> ")
        inner_html = self._main("{} ", self._wordiness)
        while self._chance(0.25):
            inner_html += self._main(self._random.choice(inline_templates), 6)
        if self._chance(0.03):
            inner_html += f'<span class="ad">{self._words(5)}</span>'
        return self._paragraph_form.format(inner_html)

    def _block(self) -> str:
        def make_table_row() -> str:
            return f"<tr>{self._some(lambda: self._main('<td>{}</td>', 4), 4, 2)}</tr>"

        block_factories = (
            lambda: self._main("<h2>{}</h2>", 8),
            lambda: self._main("<blockquote><p>{}</p></blockquote>", 40),
            lambda: self._main("<pre>{}</pre>", 40),
            lambda: self._main(
                "<figure><img src=/><figcaption>{}</figcaption></figure>", 12
            ),
            lambda: f"<ul>{self._some(lambda: self._main('<li>{}</li>', 15), 6)}</ul>",
            lambda: f"<table>{self._some(make_table_row, 4)}</table>",
            lambda: self._boilerplate(
                self._random.choice(("advert", "sidebar", "notice", "form", "hidden")),
                True,
            ),
        )
        return (
            self._paragraph()
            if self._chance(0.7)
            else self._random.choice(block_factories)()
        )

    def _article(self) -> str:
        def make_passage() -> str:
            return self._paragraph() + self._some(
                self._block, self._random.choice((1, 6, 6, 25)), 0
            )

        title_templates = (
            ("<h1>{}</h1>",) * 5
            + ("<h2>{}</h2>",)
            + ("<header><h1>{}</h1></header>",) * 2 * int(self._semantic)
        )
        headline = (
            self._main(self._random.choice(title_templates), 12)
            if self._chance(0.9)
            else ""
        )
        wrappers = (
            "<section>{}</section>",
            "<div>{}</div>",
            '<div class="post-text">{}</div>',
        )
        template = self._random.choice(("{}",) * 5 + wrappers)
        body = self._some(
            lambda: template.format(make_passage()), 1 if template == "{}" else 3
        )
        return self._part(
            "article",
            headline
            + body
            + self._maybe(0.12, "menu", "footer", "comments", announced=True),
        )

    def html(self) -> str:
        content = (
            self._maybe(0.25, "menu", "advert")
            + self._article()
            + self._maybe(0.3, "sidebar", "comments", "form")
        )
        if self._chance(0.5):
            content = self._part("main", content)
        left_column = self._maybe(0.2, "sidebar")
        right_column = self._maybe(0.3, "sidebar", "advert")
        column_layouts = (
            "{}{}{}",
            "{}{}{}",
            "<div>{}{}{}</div>",
            "<table><tr><td>{}<td>{}<td>{}</table>",
        )
        content = self._random.choice(column_layouts).format(
            left_column, content, right_column
        )
        page = (
            self._maybe(0.55, "notice", "header", "menu", "advert")
            + content
            + self._maybe(0.8, "footer")
        )
        wrappers = (
            ("{}",) * 9
            + ("<div>{}</div>",) * 4
            + ("<form>{}</form>", '<div class="has-sidebar">{}</div>')
        )
        return self._random.choice(wrappers).format(
            page + self._maybe(0.15, "notice", "hidden")
        )


def made_up_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page. The result is deterministic for a given seed."""
    generator = _PageGenerator(seed)
    return generator.html(), "\n".join(generator.main_text)
