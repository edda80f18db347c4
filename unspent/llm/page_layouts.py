"""Generate synthetic web pages with known main content, to train the extractor without hand-labelled pages.

Node features do not depend on the actual words. Main content is therefore written with one letter and boilerplate with
another, so that a node's label can be derived from its text.
"""

from random import Random

from unspent.llm.dom import HINT_WORDS

MAIN_LETTER, OTHER_LETTER = "m", "o"


class Layout:
    """Random page generator for one site, with fixed rates of semantic tags, descriptive class names and clutter."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice
        self._semantic, self._named = self._pick((0, 0.7, 1)), self._pick(
            (0, 0.5, 0.9, 1)
        )
        self._clutter = self._pick((0, 0.3, 0.6, 0.9, 0.9))
        self._paragraph_words = self._pick((3, 12, 25, 40, 70, 120))

    def html(self) -> str:
        header = self._some(self._masthead, self._menu, self._notice, self._advert)
        left = self._some(self._sidebar, self._menu, self._advert, rate=0.3)
        right = self._some(
            self._comments, self._sidebar, self._advert, self._form, self._link_box
        )
        footer = self._some(self._footer) + self._some(self._notice, rate=0.4)
        if self._named == 1 and self._chance(0.1):
            return (
                self._pick((self._menu, self._footer, self._notice, self._comments))()
                + header
                + footer
            )
        columns = (left, self._article(), right)
        if self._chance(0.12):
            return f"<table><tr><td>{header}<tr><td>{'<td>'.join(columns)}<tr><td>{footer}</table>"
        content = "".join(columns)
        for tag in self._pick(((), (), ("main",), ("div",), ("main", "div"))):
            content = self._box(tag, "content", content)
        wrappers = (
            "{}",
            "{}",
            "{}",
            "<div>{}</div>",
            "<div><div>{}</div></div>",
            "<form>{}</form>",
        )
        misleading_wrapper = f'<div class="{self._word_for(self._pick(list(HINT_WORDS)))}-layout">{{}}</div>'
        return self._pick((*wrappers, misleading_wrapper)).format(
            header + content + footer
        )

    def _article(self) -> str:
        template = self._pick(
            ("<p>{}</p>",) * 5
            + ("<div>{}</div>", '<div class="text">{}</div>', "{}<br><br>")
        )
        blocks = [template.format(self._paragraph())]
        for _ in range(self._pick((0, 1, 2, 3, 5, 8, 12, 25))):
            if self._chance(0.2):
                blocks.append(self._insert())
            blocks.append(
                self._some(self._interruption, rate=0.2)
                + template.format(self._paragraph())
            )
        if self._chance(0.2):
            size = self._pick((1, 2, 4))
            section = self._pick(("<section>{}</section>", "<div><div>{}</div></div>"))
            blocks = [
                section.format("".join(blocks[i : i + size]))
                for i in range(0, len(blocks), size)
            ]
        body = "".join(blocks) + (self._insert() if self._chance(0.15) else "")
        body = self._box("div", "content", body) if self._chance(0.3) else body
        rare_titles = (
            "<header><h1>{}</h1></header>",
            "<h2>{}</h2>",
            "<h2>{}</h2>",
            "<div>{}</div>",
            "<b>{}</b><br>",
            "",
            "",
        )
        title = self._pick(("<h1>{}</h1>",) * 7 + rare_titles)
        title = title.format(
            self._prose(8, MAIN_LETTER)
            if self._chance(0.4)
            else self._words(6, MAIN_LETTER)
        )
        if self._chance(0.6 if not self._clutter else 0.1):
            return title + body
        footer = self._some(
            self._interruption, self._link_box, self._comments, rate=0.25
        )
        tag = self._pick(("article", "article", "main"))
        if "<h1>" in title and self._chance(0.1):
            return self._box(
                "main", "content", title + self._box("div", "content", body) + footer
            )
        return self._box(
            tag,
            "content",
            self._some(self._interruption, rate=0.15) + title + body + footer,
        )

    def _paragraph(self) -> str:
        text = self._prose(self._paragraph_words, MAIN_LETTER)
        while self._chance(0.25):
            tag = self._pick(("a", "a", "b"))
            text += f" <{tag}>{self._words(2, MAIN_LETTER)}</{tag}> {self._prose(6, MAIN_LETTER)}"
        return text

    def _insert(self) -> str:
        """Generate non-paragraph article content: a heading, list, table, quote or preformatted block."""

        def render_cells(tag, typical_words):
            return self._repeat(
                lambda: f"<{tag}>{self._words(typical_words, MAIN_LETTER)}</{tag}>",
                2,
                4,
            )

        return self._pick(
            (
                f"<h2>{self._words(4, MAIN_LETTER)}</h2>",
                f"<h2>{self._prose(5, MAIN_LETTER)}</h2>",
                f"<ul>{render_cells('li', self._pick((2, 8, 15)))}</ul>",
                f"<table><tr>{render_cells('th', 1)}</tr><tr>{render_cells('td', 2)}</tr></table>",
                f"<blockquote><p>{self._prose(20, MAIN_LETTER)}</p></blockquote>",
                f"<pre>{self._prose(12, MAIN_LETTER)}</pre>",
            )
        )

    def _interruption(self) -> str:
        """Generate boilerplate embedded in the article, identifiable by its markup or links."""
        text = self._pick(("{}", "<p>{}</p>")).format(
            self._prose(self._pick((4, 15, 40)))
        )
        css_class = self._word_for(
            self._pick([hint for hint in HINT_WORDS if hint != "content"])
        )
        tag = self._pick(("aside", "footer", "nav", "div hidden"))
        inline = f"<span {self._pick(('hidden', 'class=ad'))}>{self._prose(6)}</span>"
        return self._pick(
            (
                *[f'<div class="{css_class}">{text}</div>'] * 3,
                f'<p class="{css_class}">{self._prose(15)}</p>',
                *[f"<{tag}>{text}</{tag.split()[0]}>"] * 2,
                f"<p>{self._paragraph()} {inline} {self._paragraph()}</p>",
                f"<div><a>{self._words(8)}</a></div>",
                self._form(),
                self._link_box(),
            )
        )

    def _links(self, typical_words: int) -> str:
        template = self._pick(
            ("<li><a>{}</a></li>", "<a>{}</a> | ", "<p><a>{}</a></p>")
        )
        links = self._repeat(
            lambda: template.format(self._words(typical_words)),
            1,
            8 if "|" in template else 5,
        )
        return f"<ul>{links}</ul>" if "<li>" in template else links

    def _menu(self) -> str:
        return (
            self._box("nav", "menu", self._links(1))
            if self._chance(0.8)
            else f"{self._links(1)}<hr>"
        )

    def _masthead(self) -> str:
        template = self._pick(
            ("<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>", "{}")
        )
        tagline = f"<p>{self._prose(8)}</p>" if self._chance(0.4) else ""
        return self._box(
            "header",
            "masthead",
            template.format(self._words(2)) + tagline + self._some(self._menu),
        )

    def _footer(self) -> str:
        small_print = self._repeat(
            lambda: self._pick(("{}", "<p>{}</p>")).format(self._prose(15)), 1, 2
        )
        links = self._links(2)
        return self._box(
            "footer",
            "colophon",
            self._pick((small_print, small_print, links, links + small_print)),
        )

    def _notice(self) -> str:
        action = self._pick(("<button></button>", f" <a>{self._words(2)}</a>", ""))
        return self._box(
            "div",
            "notice",
            self._pick(("{}", "<p>{}</p>")).format(self._prose(25)) + action,
        )

    def _advert(self) -> str:
        return self._box(
            "div",
            "advert",
            self._pick(("{}", "<a>{}</a>", "<p>{}</p>")).format(self._prose(12)),
        )

    def _form(self) -> str:
        intro = f"<p>{self._prose(15)}</p>" if self._chance(0.6) else ""
        form = f"<form>{intro}<label>{self._words(2)}</label><input><button></button></form>"
        return (
            self._box("div", "action", self._heading() + form)
            if self._chance(0.4)
            else form
        )

    def _link_box(self) -> str:
        return self._box(
            "div",
            self._pick(("sidebar", "action")),
            self._heading() + self._links(self._pick((1, 7))),
        )

    def _sidebar(self) -> str:
        tag = "article" if self._chance(self._semantic / 2) else "div"

        def render_teaser():
            return f"<{tag}><h3><a>{self._words(6)}</a></h3><p>{self._prose(18)}</p></{tag}>"

        widgets = (
            self._link_box,
            lambda: self._repeat(render_teaser, 2, 3),
            lambda: f"<p>{self._prose(30)}</p>",
        )
        return self._box(
            "aside",
            "sidebar",
            self._heading() + self._repeat(lambda: self._pick(widgets)(), 1, 2),
        )

    def _comments(self) -> str:
        tag = self._pick(("div", "div", "li", "article"))
        typical_words = self._pick((8, 25, 60))
        css_class = self._word_for("discussion") if self._chance(self._named) else "x"
        bylines = (
            "<div>{}</div>",
            "<a>{}</a>",
            "<b>{}</b>",
            "<h4>{}</h4>",
            "<p><a>{}</a></p>",
        )
        byline = self._pick(bylines if css_class == "x" else (*bylines, "", ""))
        reply = self._pick(("", f"<a>{self._words(1)}</a>"))
        body = self._pick(("{}", "{}", '<div class="body">{}</div>'))

        def render_comment():
            text = body.format(
                self._repeat(
                    lambda: f"<p>{self._prose(typical_words)}</p>",
                    1,
                    self._pick((1, 1, 3)),
                )
            )
            return f'<{tag} class="{css_class}">{byline.format(self._words(2))}{text}{reply}</{tag}>'

        thread = ("<ol>{}</ol>" if tag == "li" else "{}").format(
            self._repeat(render_comment, 1, 6)
        )
        return self._box(
            "section",
            "discussion",
            self._heading() + thread + self._some(self._form, rate=0.4),
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(2)}</h3>" if self._chance(0.6) else ""

    def _box(self, tag: str, hint: str, inner_html: str) -> str:
        tag = tag if self._chance(self._semantic) else "div"
        css_class = (
            self._word_for(hint)
            if self._chance(self._named)
            else self._pick(("", f"x{self._random.random()}"))
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _word_for(self, hint: str) -> str:
        return self._pick(HINT_WORDS[hint].split())

    def _prose(self, typical_words: int, letter: str = OTHER_LETTER) -> str:
        text = self._words(typical_words, letter)
        return (
            text + "." * (len(text) // self._pick((30, 60, 120)) + 1)
            if self._chance(0.9)
            else text
        )

    def _words(self, typical_words: int, letter: str = OTHER_LETTER) -> str:
        return letter * max(
            1, round(6 * typical_words * self._random.lognormvariate(0, 0.8))
        )

    def _some(self, *renderers, rate: float = 1) -> str:
        selected = [
            render for render in renderers if self._chance(self._clutter * rate)
        ]
        return "".join(
            render() for render in self._random.sample(selected, len(selected))
        )

    def _repeat(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
