"""Generate synthetic training pages from common layouts when no hand-labelled pages exist.

Layouts use semantic markup, ``div`` elements with class names, or plain ``div`` elements. The text
is placeholder content, because block features are language-independent.
"""

from random import Random

from rosterlake.llm.page_blocks import LABEL_ATTRIBUTE

# Maps each page region to its semantic tag and common CSS class names.
_PAGE_REGIONS = {
    "menu": ("nav", ["menu", "navbar", "breadcrumbs"]),
    "header": ("header", ["site-header", "masthead"]),
    "footer": ("footer", ["footer", "copyright"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "share"]),
    "form": ("form", ["contact-form"]),
    "article": ("article", ["post", "entry-content", "story"]),
    "main": ("main", ["content", "main"]),
    "advert": (None, ["ad", "sponsored", "promo-box"]),
    "notice": (None, ["cookie-notice", "newsletter"]),
    "comments": (None, ["comments", "replies"]),
    "hidden": (None, ["hidden"]),
}


def labelled_page(seed: int) -> str:
    """Generate a synthetic page with its main text labelled. Deterministic for a given seed."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )

    def page(self) -> str:
        before = self._some(
            0.5, "notice", "header", "menu", "advert", "sidebar", "stray"
        )
        after = self._some(
            0.5, "sidebar", "advert", "comments", "form", "stray", "notice"
        )
        article = self._article()
        if self._chance(0.3):
            article = self._wrap(
                "main", article + self._some(0.5, "comments", "sidebar", "menu")
            )
        body = before + article + after + self._some(0.9, "footer")
        wrapper_tag = self._random.choice(["span"] * 8 + ["div"] * 8 + ["form"])
        return f"<html><body><{wrapper_tag}>{body}</{wrapper_tag}></body></html>"

    def _article(self) -> str:
        region_choices = ["article"] * 4 + ["main", None]
        region = None if self._style == "bare" else self._random.choice(region_choices)
        title = f"<h1>{self._words(1, 12)}</h1>" * self._chance(0.85)
        if region == "article" and self._chance(0.2):
            title = self._wrap("header", title)
        num_passages = self._random.choice(
            [0, 1, 1, 2, 4, 8, 12] if region else [2, 4, 8, 12]
        )
        passages = [self._passage() for _ in range(num_passages)]
        if not region:
            passages.append(f"<p>{self._words(70, 150)}</p>")
        boilerplate_regions = ("advert", "sidebar", "notice", "form", "hidden", "menu")
        if self._style != "bare":
            passages += [self._some(0.1, name) for name in boilerplate_regions]
        self._random.shuffle(passages)
        if self._style != "bare":
            passages.append(self._some(0.15, "footer", "comments"))
        return self._wrap(region, title + "".join(passages), label=1)

    def _passage(self) -> str:
        sentence = self._words(8, 120)
        phrase = self._words(1, 8)
        return self._random.choice(
            [f"<p>{sentence}</p>"] * 8
            + [f"<p>{phrase}</p>"] * 3
            + [
                f"<p>{sentence} {self._link()} {phrase}</p>",
                f"<p>{sentence}</p><p>{self._link()}</p><p>{sentence}</p>",
                f"<h2>{phrase}</h2><p>{sentence}</p>",
                f"<section><h3>{phrase}</h3><p>{sentence}</p></section>",
                f"<div>{sentence}</div>",
                f"<ul><li>{phrase}<li>{self._words(2, 30)}</ul>",
                f"<ol><li>{sentence}<li>{phrase}</ol>",
                f"<blockquote><p>{sentence}</p></blockquote>",
                f"<pre>{sentence}</pre>",
                f"<table><tr><th>{phrase}<td>{phrase}</table>",
                f"<figure><figcaption>{phrase} ©</figcaption></figure>",
            ]
        )

    def _some(self, probability: float, *regions: str) -> str:
        sampled = [region for region in regions if self._chance(probability)]
        return "".join(
            self._wrap(region, self._filling(region), label=0) for region in sampled
        )

    def _filling(self, region: str) -> str:
        links = [self._link() for _ in range(self._random.randint(1, 7))]
        link_list = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        phrase = self._words(1, 5)
        text = self._words(3, 18 if self._style == "bare" or region == "stray" else 90)
        text_variants = [
            text,
            f"<p>{text}</p>",
            f"<h3>{phrase}</h3><p>{text} {links[0]}</p>",
        ]
        comment_tag = self._random.choice(
            ["div", "li", "article" if self._style != "bare" else "div"]
        )
        comments = f"<{comment_tag}><b>{phrase}</b><p>{text}</p></{comment_tag}>" * len(
            links
        )
        variants_by_region = {
            "menu": [
                link_list,
                link_list,
                " | ".join(links),
                f"{links[0]} &gt; {phrase}",
            ],
            "header": [
                f"<h1>{phrase}</h1>{link_list}",
                f"{links[0]}<p>{phrase}</p>",
                *text_variants,
            ],
            "footer": [
                f"&copy; {text}",
                f"{link_list}<p>&copy; {phrase}</p>",
                *text_variants,
            ],
            "sidebar": [f"<h2>{phrase}</h2>{link_list}", link_list, *text_variants],
            "form": [
                f"<p>{text}</p><label>{phrase}</label><input><button>{phrase}</button>",
                phrase,
            ],
            "comments": [comments, *text_variants],
        }
        return self._random.choice(
            variants_by_region.get(region, [*text_variants, links[0]])
        )

    def _wrap(
        self, region: str | None, inner_html: str, label: int | None = None
    ) -> str:
        tag = "div"
        attributes = "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        if region in _PAGE_REGIONS and self._style != "bare":
            semantic_tag, class_names = _PAGE_REGIONS[region]
            if self._style == "semantic" and semantic_tag:
                tag = semantic_tag
            else:
                attributes += f' class="{self._random.choice(class_names)}"'
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, 6)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(["lorem"] * num_words) + "." * self._chance(
            0.8 if num_words > 6 else 0.3
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
