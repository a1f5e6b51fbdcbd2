"""Synthetic labelled pages in common site layout families, filled with placeholder text.

A component's label comes from its purpose on the page, never from its markup. As on real sites, class and id names are
often missing, meaningless or misleading, so a model must weigh them against the structure and position of the text.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from random import Random

from linefill.llm.page_tree import LABEL_ATTRIBUTE

_YES = f'{LABEL_ATTRIBUTE}="yes"'
_NO = f'{LABEL_ATTRIBUTE}="no"'
# Maps each component type to its semantic tags and roles, and to the keywords that sites use in its class or id.
_MARKUP = {
    "menu": (
        ("nav", "nav", "header", "footer", "menu", 'div role="navigation"'),
        "nav navbar navigation menu topbar breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "masthead": (
        ("header", "header", 'div role="banner"'),
        "header masthead logo branding kopf cabecera",
    ),
    "footer": (
        ("footer", "footer", 'div role="contentinfo"'),
        "footer copyright legal impressum pied pie",
    ),
    "advert": (
        (),
        "ad ad ads advert advertisement adsense banner promo sponsor sponsored werbung anzeige publicidad",
    ),
    "notice": (
        ("dialog", 'div role="dialog"', 'div role="alert"'),
        "cookie cookies consent gdpr notice alert newsletter subscribe signup popup modal disclaimer hinweis aviso",
    ),
    "box": (
        ("aside", "aside", 'div role="complementary"'),
        "sidebar sidebar side widget related recommended share sharing social search login tags seitenleiste",
    ),
    "comments": (
        (),
        "comment comment comments comments replies reply respond disqus kommentare comentarios",
    ),
    "story": (
        (),
        "article content entry main post story text body inhalt beitrag contenu contenido",
    ),
}
_NEUTRAL_NAMES = (
    "area block box col container inner item list open outer panel row section site slot top wrap wrapper"
).split()
# Topics that an article section may cover, and that may therefore appear in its id or class.
_SUBJECTS = "discussion related search side share social navigation menu method results history notes".split()


@dataclass(frozen=True)
class LayoutFamily:
    """Markup conventions of a site type: main content tags, and the rates of semantic tags and descriptive names."""

    story_tags: tuple[str, ...]
    tagged: float
    named: float


LAYOUT_FAMILIES = {
    "semantic": LayoutFamily(("article",), tagged=0.9, named=0.1),
    "blog": LayoutFamily(("article", "article", "div"), tagged=0.5, named=0.9),
    "documentation": LayoutFamily(
        ("main", 'div role="main"', "section"), tagged=0.7, named=0.5
    ),
    "named blocks": LayoutFamily(("div",), tagged=0, named=1),
    "app": LayoutFamily(("article", "main", "div"), tagged=0.3, named=0.1),
    "table": LayoutFamily(("td", "div"), tagged=0, named=0.2),
    "plain": LayoutFamily(("",), tagged=0.7, named=0.7),
}


def generate_synthetic_pages(
    num_pages: int, seed: int = 0, families: Collection[str] = tuple(LAYOUT_FAMILIES)
) -> list[str]:
    """Generate ``num_pages`` random HTML pages from the given layout families, with labels as element attributes."""
    rng = Random(seed)
    return [
        _SiteGenerator(rng, LAYOUT_FAMILIES[rng.choice(sorted(families))]).page()
        for _ in range(num_pages)
    ]


def _render_element(start_tag: str, inner_html: str, label: str = "") -> str:
    return f"<{start_tag} {label}>{inner_html}</{start_tag.split()[0]}>"


class _SiteGenerator:
    def __init__(self, rng: Random, family: LayoutFamily):
        self._random = rng
        self._family = family
        self._is_terse = False

    def page(self) -> str:
        tag = self._pick(*self._family.story_tags)
        before = self._some(
            2,
            self._menu,
            self._masthead,
            self._advert,
            self._notice,
            self._box,
            self._form,
        )
        after = self._some(
            3,
            self._footer,
            self._footer,
            self._menu,
            self._advert,
            self._notice,
            self._box,
            self._form,
        )
        if self._chance(0.06):
            boilerplate = (
                self._menu() + self._some(1, self._advert) + self._footer(marked=True)
            )
            return _render_element(
                "body", self._pick(boilerplate, self._text(200)), _YES
            )
        # Very short main content can only be distinguished from other text when a landmark tag identifies it.
        is_landmark = tag not in ("", "div", "section", "td")
        self._is_terse = is_landmark and self._chance(0.2)
        content = self._story(tag, is_landmark)
        self._is_terse = False
        if self._chance(0.2):
            before = after = ""
        if self._chance(0.35):
            content += self._comments(marked=not tag)
        if is_landmark and self._chance(0.25):
            aside = _render_element(
                "div", self._pick(self._text(120), self._paragraphs(3, 120)), _NO
            )
            content = self._pick(aside + content, content + aside)
        if tag == "td":
            footer_row = _render_element(
                "tr", _render_element("td", self._text(12)), _NO
            ) * self._chance(0.5)
            content = _render_element(
                "table",
                _render_element(
                    "tr", _render_element("td", self._links(), _NO) + content
                )
                + footer_row,
            )
            content += _render_element("p", self._text(8), _NO) * self._chance(0.4)
        while self._chance(0.35):
            wrapper = (
                self._pick("div", "div", "div", "div", "main", "section")
                + self._misleading_name()
            )
            content = _render_element(
                wrapper,
                self._some(1, self._menu, str)
                + content
                + self._some(1, self._box, self._advert),
            )
        body = before + content + after
        return _render_element(
            "body",
            (
                _render_element("form", body)
                if not is_landmark and self._chance(0.04)
                else body
            ),
            _YES,
        )

    def _story(self, tag: str, is_landmark: bool) -> str:
        lead = self._paragraph(150, 1 if is_landmark else 40)
        blocks = [self._block() for _ in range(self._pick(0, 1, 1, 2, 3, 5, 8))]
        blocks += [self._interruption() for _ in range(self._pick(0, 0, 1, 1, 3))]
        self._random.shuffle(blocks)
        body = lead + "".join(blocks)
        if self._chance(0.2):
            body = (
                lead * self._chance(0.5)
                + self._section()
                + self._some(3, self._section)
            )
        elif self._chance(0.15):
            body = "<br>".join(
                self._sentence(150, 1 if is_landmark else 40)
                for _ in range(self._pick(1, 1, 3))
            )
        elif self._chance(0.2):
            body = _render_element(
                "div" + self._misleading_name("box"), self._paragraph(150, 30) + body
            )
        if self._chance(0.15):
            body = _render_element("div", body)
        elif self._chance(0.05):
            # Simulate the deep nesting caused by missing end tags.
            for _ in range(self._pick(2, 5, 12)):
                body = _render_element(
                    "div", self._pick(self._paragraph, self._text)(90, 20) + body
                )
        body += self._some(1, str, lambda: self._footer(marked=True)) + self._some(
            1, str, self._comments
        )

        headline = _render_element(
            self._pick("h1", "h1", "h1", "h2") + self._subject_name(), self._text(12)
        )
        if is_landmark and self._chance(0.2):
            headline = _render_element(
                "header",
                headline + _render_element("p", self._text(8), _NO) * self._chance(0.7),
            )
        elif self._chance(0.2):
            headline = ""
        if not tag:
            return headline + body
        start_tag = tag + (
            self._name("story")
            if self._chance(self._family.named / 2)
            else self._misleading_name()
        )
        if headline.startswith("<h1") and tag != "td" and self._chance(0.2):
            return headline + _render_element(start_tag, body)
        return _render_element(start_tag, headline + body)

    def _section(self) -> str:
        heading = _render_element(
            self._pick("h2", "h2", "h3"), self._text(6)
        ) * self._chance(0.85)
        start_tag = self._pick("section", "section", "div") + self._subject_name(0.8)
        return _render_element(
            start_tag, heading + self._paragraph(150, 10) + self._some(2, self._block)
        )

    def _block(self) -> str:
        if self._chance(0.55):
            return self._paragraph(150)
        items = [self._text(15) for _ in range(self._pick(1, 2, 4))] + [
            self._link()
        ] * self._chance(0.3)
        code = f'{self._text(9)} <span class="{self._pick("comment", "string", "tag")}">{self._text(9)}</span>'
        table_rows = (
            f"<tr><td>{self._text(4)}<td>{self._text(4)}"
            for _ in range(self._pick(1, 3))
        )
        return self._pick(
            _render_element(
                self._pick("h2", "h3", "h4") + self._subject_name(0.6), self._text(8)
            ),
            _render_element("h2" + self._misleading_name(), self._text(8)),
            _render_element(
                self._pick("ul", "ol"), "".join(f"<li>{item}" for item in items)
            ),
            _render_element(
                self._pick("blockquote", "div", "div" + self._neutral_name()),
                self._paragraphs(2, 60),
            ),
            _render_element("pre", self._pick(code, self._text(40))),
            _render_element("table", "".join(table_rows)),
            _render_element("dl", f"<dt>{self._text(3)}<dd>{self._text(30)}"),
            _render_element(
                "figure", f'<img src="/"><figcaption>{self._text(15)}</figcaption>'
            ),
        )

    def _interruption(self) -> str:
        """Generate boilerplate that can appear inside the main content."""
        hidden_tag = self._pick(
            "p hidden", "div hidden", 'div style="display:none"', "template", "button"
        )
        return self._pick(
            self._advert,
            self._advert,
            self._form,
            self._links,
            lambda: self._notice(marked=True),
            lambda: self._box(marked=True),
            lambda: _render_element(hidden_tag, self._text(30), _NO),
        )()

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _masthead(self) -> str:
        site_name = _render_element(
            self._pick("h1", "div", "p"), self._pick(self._link(), self._text(4))
        )
        return self._part(
            "masthead", site_name + self._some(1, self._menu), marked=True
        )

    def _footer(self, marked: bool = False) -> str:
        marked = marked or self._chance(0.6)
        text = self._text(120 if marked else 12)
        return self._part(
            "footer",
            self._pick(text, f"<p>{text}</p>", f"<p>{text}</p>{self._links()}"),
            marked,
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._pick(self._text(120), self._paragraphs(2, 90), self._link()),
            marked=True,
        )

    def _notice(self, marked: bool = False) -> str:
        buttons = f"<button>{self._text(2)}</button>" * self._pick(0, 0, 1, 2)
        return self._part(
            "notice",
            self._pick(self._text(50), self._paragraph(50)) + buttons,
            marked or not buttons,
        )

    def _form(self) -> str:
        fields = (
            f"<label>{self._text(4)}</label><input>",
            f"<button>{self._text(2)}</button>",
            self._paragraph(25),
        )
        dropdown = f"<select><option>{self._text(2)}<option>{self._text(2)}</select>"
        return _render_element(
            "form",
            "".join(
                self._random.sample(
                    [*fields, dropdown, self._text(6)], self._pick(1, 3)
                )
            ),
            _NO,
        )

    def _box(self, marked: bool = False) -> str:
        title = f"<h3>{self._text(3)}</h3>" * self._chance(0.5)
        tag = self._pick("article", "div")
        teasers = "".join(
            _render_element(tag, self._link() + self._paragraph(15))
            for _ in range(self._pick(1, 2, 3))
        )
        if self._chance(0.3):
            return self._part(
                "box",
                title + self._pick(self._text(120), self._paragraphs(2, 90)),
                marked=True,
            )
        return self._part(
            "box",
            title + self._pick(self._links(), teasers, self._paragraph(10)),
            marked,
        )

    def _comments(self, marked: bool = True) -> str:
        tag, name_attr = self._pick("article", "article", "div", "li"), self._name(
            "comments"
        ) * self._chance(0.4)
        has_author = self._chance(0.5)
        items = "".join(
            _render_element(
                tag + name_attr,
                _render_element("div", self._link()) * has_author
                + self._paragraphs(2, 120),
            )
            for _ in range(self._pick(1, 1, 2, 4))
        )
        if tag == "li":
            items = _render_element(
                self._pick("ol", "ul") + self._name("comments"), items, _NO
            )
        elif marked and self._chance(0.4):
            items, name_attr = self._pick(self._text(120), self._paragraphs(3, 120)), ""
        if tag == "li" and self._chance(0.5):
            return items
        title = f"<h2>{self._text(2)}</h2>" * self._chance(0.5)
        return self._part(
            "comments",
            title + items,
            not name_attr and (marked or not has_author and tag == "div"),
        )

    def _part(self, component: str, inner_html: str, marked: bool = False) -> str:
        """Render a boilerplate component.

        Set ``marked`` to force a semantic tag or descriptive name when structure alone wouldn't identify it.
        """
        tags = _MARKUP[component][0]
        is_named = self._chance(self._family.named)
        if tags and self._chance(self._family.tagged):
            return _render_element(
                self._pick(*tags) + self._name(component) * is_named, inner_html, _NO
            )
        tag = self._pick(
            "div", "div", "div", "section", "section" if "<" in inner_html else "p"
        )
        needs_name = (
            is_named or marked or tag == "p" or self._family.story_tags == ("",)
        )
        return _render_element(
            tag + (self._name(component) if needs_name else self._neutral_name()),
            inner_html,
            _NO,
        )

    def _links(self) -> str:
        links = [self._link() for _ in range(self._random.randint(2, 6))]
        if self._chance(0.5):
            return _render_element("div", self._pick(" ", " | ").join(links), _NO)
        return _render_element("ul", "".join(f"<li>{link}" for link in links), _NO)

    def _name(self, component: str) -> str:
        keyword = self._pick(*_MARKUP[component][1].split())
        filler = self._neutral_word()
        name = self._pick(
            keyword,
            keyword,
            f"{keyword}-{filler}",
            f"{filler}_{keyword}",
            keyword + filler.title(),
        )
        if len(keyword) > 5 and self._chance(0.15):
            name = keyword + filler
        return f' {self._pick("class", "class", "id")}="{name}"'

    def _neutral_name(self) -> str:
        word = self._pick(self._neutral_word(), self._neutral_word(), "content", "text")
        return f' class="{self._neutral_word()}-{word}"' * self._chance(0.5)

    def _misleading_name(self, *components: str) -> str:
        """Return an optional class attribute that often mentions boilerplate, like a wrapper's ``has-sidebar``."""
        keyword = self._pick(
            *_MARKUP[self._pick(*components or ("box", "comments", *_MARKUP))][
                1
            ].split()
        )
        filler = self._neutral_word()
        name = self._pick(
            f"has-{keyword}",
            f"{filler} with-{keyword}",
            f"post {keyword}-{filler}",
            f"content-{keyword}-{filler}",
        )
        return self._pick(
            "", self._neutral_name(), f' class="{name}"', f' class="{filler}-{keyword}"'
        )

    def _subject_name(self, probability: float = 0.2) -> str:
        subject = self._pick(*_SUBJECTS)
        filler = self._neutral_word()
        return (
            f' id="{self._pick(subject, f"{subject}-{filler}", f"{filler}-{subject}", filler)}"'
            * self._chance(probability)
        )

    def _neutral_word(self) -> str:
        return self._pick(
            self._pick(*_NEUTRAL_NAMES),
            "".join(self._random.choices("bcdfgklmnprstvz", k=6)),
        )

    def _paragraphs(self, max_paragraphs: int, max_words: int) -> str:
        return "".join(
            self._paragraph(max_words)
            for _ in range(self._random.randint(1, max_paragraphs))
        )

    def _paragraph(self, max_words: int, min_words: int = 1) -> str:
        return _render_element(
            "p" + self._neutral_name() * self._chance(0.2),
            self._sentence(max_words, min_words),
        )

    def _sentence(self, max_words: int, min_words: int) -> str:
        text = self._text(max_words, min_words)
        if self._chance(0.75):
            return text
        word = self._neutral_word()
        name_attr = f'{self._pick("class", "class", "id")}="{self._pick(word, f"{self._pick(*_SUBJECTS)}-{word}")}"'
        inline = self._pick(
            self._link(),
            _render_element(
                f"{self._pick('span', 'span', 'a', 'em', 'i', 'code')} {name_attr}",
                self._text(4),
            ),
            _render_element(
                "span"
                + self._pick(self._name("advert"), self._name("advert"), " hidden"),
                self._text(6),
                _NO,
            ),
        )
        return self._pick(
            f"{inline} {text}",
            f"{text} {inline} {self._sentence(20, 1)}",
            f"{text} sit {inline}",
        )

    def _link(self) -> str:
        return f'<a href="/">{self._text(7)}</a>'

    def _text(self, max_words: int, min_words: int = 1) -> str:
        exponent = self._random.random() ** 0.75
        num_words = (
            self._pick(1, 1, 3)
            if self._is_terse
            else round(min_words * (max_words / min_words) ** exponent)
        )
        return " ".join(
            ["lorem"] * (num_words - 1) + [self._pick("a", "sit", "dolores")]
        )

    def _some(self, max_count: int, *factories: Callable[[], str]) -> str:
        return "".join(
            self._pick(*factories)() for _ in range(self._random.randint(0, max_count))
        )

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
