"""Synthetic training pages in varied layouts, with ground-truth main text.

Crawled pages are unlabelled, and those that mark up their article are the easy cases. These pages cover the rest:
sites that identify sections only in attributes, or not at all, and boilerplate inside the article. The text is random.
"""

import random
import string

from millrace.llm.extraction.dom import HINTS


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic, self._named = (
            self._random.choice([0, 0.5, 0.95, 1]) for _ in range(2)
        )
        self._words_per_paragraph = self._random.choice([8, 25, 50, 90])
        self.main_text: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _label(self, max_words: int = 3) -> str:
        letters = string.ascii_lowercase
        return " ".join(
            "".join(self._random.choices(letters, k=len(self._some(2, 9))))
            for _ in self._some(1, max_words)
        )

    def _prose(self, approx_words: float) -> str:
        length = 3 + int(6 * approx_words * self._random.lognormvariate(-0.3, 0.9))
        clauses = (
            self._label(12) + self._random.choice("..,")
            for _ in range(1 + length // 40)
        )
        return " ".join(clauses)[:length].strip(" ,.") + "." * self._maybe(0.9)

    def _box(self, content: str, hint: str | None = None, tag: str = "div") -> str:
        """Wrap content in an element with a semantic tag, a class hint, both or neither, based on the site's style."""
        tag = tag if self._maybe(self._semantic) else "div"
        css_class = (
            self._random.choice(HINTS[hint].split())
            if hint and self._maybe(self._named)
            else "x"
        )
        if css_class != "x" and self._maybe(0.15):
            # Real class names can mislead: "comment-body" is not main content, but "post has-comments" is.
            css_class += " " + self._random.choice(
                ["comments", "sidebar", "ads"] if hint == "content" else ["body", "top"]
            )
        return f'<{tag} class="{css_class}">{f"<div>{content}</div>" if self._maybe(0.15) else content}</{tag}>'

    def _line(self, text: str) -> str:
        return self._random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(text)

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._label(max_words)}{"." * self._maybe(0.1)}</a>'

    def _links(self, max_words: int = 2) -> str:
        links = [
            self._link(max_words) for _ in self._some(2, 25 if self._maybe(0.05) else 7)
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.6)
            else self._line(" | ".join(links))
        )

    def _heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(
            self._random.randint(2, 4), self._label()
        ) * self._maybe(0.7)

    def _menu(self) -> str:
        return self._box(self._links(), "menu", "nav")

    def _advert(self) -> str:
        return self._box(
            self._line(f"{self._prose(12)} {self._link() * self._maybe(0.5)}"),
            "advert",
            self._aside(),
        )

    def _aside(self) -> str:
        return "aside" if self._maybe(0.3) else "div"

    def _notice(self) -> str:
        action = self._random.choice(["<button></button>", self._link(), ""])
        return self._box(self._line(self._prose(25)) + action, "notice")

    def _form(self) -> str:
        form = f"<form>{self._heading()}{self._line(self._prose(10))}<input><button></button></form>"
        return self._box(form, "tool") if self._maybe(0.5) else form

    def _sharing(self) -> str:
        return self._box(self._label() * self._maybe(0.3) + self._links(), "tool")

    def _related(self) -> str:
        tag = self._random.choice(["div", "div", "article"])
        teasers = (
            f"<h4>{self._link(8)}</h4>{self._line(self._prose(18))}"
            for _ in self._some(1, 4)
        )
        teasers = (self._box(teaser, None, tag) for teaser in teasers)
        about = "".join(
            f"<p>{self._prose(30)}</p>" for _ in self._some(1, 2)
        ) * self._maybe(0.4)
        related_items = self._random.choice(["".join(teasers), self._links(8)])
        return self._box(self._heading() + about + related_items, "sidebar", "aside")

    def _comments(self) -> str:
        author_template = self._random.choice(
            [
                "<b>{}</b> ",
                "<div>{}</div>",
                "<h5>{}</h5>",
                '<p><a href="/">{}</a></p>',
                "",
            ]
        )
        body_template = self._random.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div><p>{}</p></div>"]
        )
        body_template += self._link(1) * self._maybe(0.4)
        hint = self._random.choice(["comment", None])
        tag = self._random.choice(["article", "div", "div", "li"])
        posts = (
            author_template.format(self._label())
            + body_template.format(self._prose(40))
            for _ in self._some(1, 7)
        )
        thread = ("<ol>{}</ol>" if tag == "li" else "{}").format(
            "".join(self._box(post, hint, tag) for post in posts)
        )
        return self._box(
            self._heading() + thread + self._form() * self._maybe(0.3), "comment"
        )

    def _clutter(self, probability: float, *builders) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._maybe(probability)
        )

    def _main(self, text: str, tag: str) -> str:
        self.main_text.append(text)
        words = text.split(" ")
        for _ in (
            self._some(0, len(words) // self._random.choice([2, 12, 12, 30]))
            if self._maybe(0.4)
            else ()
        ):
            index = self._random.randrange(len(words))
            words[index] = self._random.choice(
                ['<a href="/">{}</a>', "<em>{}</em>"]
            ).format(words[index])
        return (
            " ".join(words) + "<br>"
            if tag == "br"
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _inset(self) -> str:
        def build_cells() -> str:
            return "".join(self._main(self._label(), "td") for _ in range(3))

        builders = [
            lambda: f"<ul>{''.join(self._main(self._prose(8), 'li') for _ in self._some(2, 6))}</ul>",
            lambda: f"<table>{''.join(f'<tr>{build_cells()}</tr>' for _ in self._some(2, 4))}</table>",
            lambda: f"<blockquote>{self._main(self._prose(25), 'p')}</blockquote>",
            lambda: f"<figure><img>{self._main(self._prose(8), 'figcaption')}</figure>",
            lambda: self._main(self._prose(25), "pre"),
            lambda: self._main(self._prose(25), "blockquote"),
            *[
                lambda: self._main(
                    self._random.choice([self._label(8), self._prose(6)]), "h2"
                )
            ]
            * 3,
        ]
        return self._random.choice(builders)()

    def _paragraphs(
        self, tag: str, max_paragraphs: int, inset_prob: float, boilerplate_prob: float
    ) -> str:
        parts = []
        for _ in self._some(1, max_paragraphs):
            parts.append(self._main(self._prose(self._words_per_paragraph), tag))
            parts.append(self._inset() if self._maybe(inset_prob) else "")
            parts.append(
                self._clutter(
                    boilerplate_prob,
                    self._advert,
                    self._advert,
                    self._related,
                    self._form,
                    self._notice,
                )
            )
        return "".join(parts)

    def _article(self) -> str:
        choose = self._random.choice
        headline = choose([self._label(10), self._prose(8)])
        title = (
            self._main(headline, choose(["h1"] * 6 + ["h2"]))
            if self._maybe(0.93)
            else ""
        )
        title += self._box(f"{self._label()} {self._link()}", "tool") * self._maybe(0.2)
        title = (
            self._box(title, choose(["header", None]), "header")
            if self._maybe(0.25)
            else title
        )
        style = (
            choose(["p"] * 8 + ["div", "br"]),
            choose([2, 6, 16]),
            choose([0, 0.15, 0.4]),
            choose([0, 0, 0.04]),
        )
        if self._maybe(0.2):
            body = "".join(
                self._box(self._paragraphs(*style)) + self._clutter(0.3, self._advert)
                for _ in range(3)
            )
        else:
            body = self._paragraphs(*style)
        body = self._box(body, "content") if self._maybe(0.35) else body
        tail = self._clutter(
            choose([0, 0.3]), self._sharing, self._related, self._comments, self._footer
        )
        if self._maybe(0.08):
            return title + body + tail
        if self._maybe(0.1):
            return title + self._box(body + tail, "content", "article")
        return self._box(
            title + body + tail,
            "content",
            choose(["article", "article", "article", "main"]),
        )

    def _footer(self) -> str:
        return self._box(
            self._links() * self._maybe(0.5) + self._line(self._prose(15)),
            "footer",
            "footer",
        )

    def page(self) -> str:
        boilerplate_prob = self._random.choice([0, 0.3, 0.6])
        site_name = self._random.choice(
            ["<h1>{}</h1>", "<div>{}</div>", "<div>{}</div>", "{}"]
        )
        site_name = site_name.format(self._random.choice([self._link(), self._label()]))
        header = self._box(
            site_name + self._line(self._prose(7)) * self._maybe(0.4) + self._menu(),
            "header",
            "header",
        )
        top = self._clutter(boilerplate_prob, self._notice) + (
            header if self._maybe(0.6) else self._menu()
        )
        top += self._clutter(0.4, self._advert)
        middle = self._clutter(boilerplate_prob / 2, self._menu, self._advert)
        middle += self._article() if self._maybe(0.97) else self._box(self._links(8))
        middle += self._clutter(
            boilerplate_prob, self._comments, self._related, self._form
        )
        columns = [self._box(middle, "content", "main") if self._maybe(0.5) else middle]
        if self._maybe(boilerplate_prob * 1.4):
            sidebar = self._related() + self._clutter(
                0.3, self._advert, self._form, self._related
            )
            columns.insert(self._maybe(0.7), self._box(sidebar, "sidebar", "aside"))
        if self._maybe(0.15):
            return self._table_page(top, columns)
        wrapper = self._random.choice(
            ["{}"] * 6 + ["<div>{}</div>"] * 3 + ['<div class="with-sidebar">{}</div>']
        )
        body = (
            top
            + wrapper.format("".join(columns))
            + self._footer()
            + self._clutter(boilerplate_prob / 2, self._notice)
        )
        body = middle if self._maybe(0.05) else body
        return self._random.choice(
            ["{}"] * 15 + ["<div>{}</div>"] * 4 + ["<form>{}</form>"]
        ).format(body)

    def _table_page(self, top: str, columns: list[str]) -> str:
        cells = "".join(
            f"<td>{column}</td>"
            for column in [self._links()] * self._maybe(0.5) + columns
        )
        bottom = self._random.choice([self._footer(), self._line(self._prose(10))])
        template = (
            "{}<table><tr>{}</table>{}"
            if self._maybe(0.4)
            else "<table><tr><td>{}<tr>{}<tr><td>{}</table>"
        )
        return template.format(top * self._maybe(0.7), cells, bottom)

    def fragment(self) -> str:
        """Generate an HTML fragment with minimal page structure around the text."""
        title = self._main(self._label(8), "h1") if self._maybe(0.5) else ""
        body = title + self._paragraphs(
            self._random.choice(["p", "p", "br", "div"]), 3, 0.1, 0
        )
        return self._clutter(0.3, self._menu) + body + self._clutter(0.3, self._footer)


def compose_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page. The output is deterministic for a given seed."""
    generator = _PageGenerator(seed)
    page = generator.page() if seed % 12 else generator.fragment()
    return page, "\n".join(generator.main_text)
