"""Heuristics that classify HTML elements as content or boilerplate by tag, role, class and id."""

import re
from enum import IntEnum

from termloom.llm.memo import Memoized


class BoilerplateLevel(IntEnum):
    """Classification of an element, ordered from definite content to definite boilerplate."""

    CONTENT = 0
    # A boilerplate keyword mixed with other words, as in "share-price". Resolved by the content.
    DOUBTFUL = 1
    # A layout region such as a sidebar, or an article wrapper that is named after one.
    REGION = 2
    # An ad, notice, comment section or form, unless it contains the headline and most of the page.
    EXTRA = 3
    FURNITURE = 4


# Elements and ARIA roles that are never part of an article.
_BOILERPLATE_TAGS = set(
    """aside audio button canvas datalist dialog footer iframe menu nav noscript object script
    select style svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner comment complementary contentinfo dialog menu menubar navigation
    search""".split()
)
# schema.org types and properties that mark boilerplate.
_BOILERPLATE_MICRODATA = set(
    """BreadcrumbList Comment SiteNavigationElement UserComments WPAdBlock WPFooter WPHeader
    WPSideBar breadcrumb comment""".split()
)

# Class and id keywords. Strong words mark boilerplate in any context, weak words only on their own.
# Region words name a part of the page layout, and filler words carry no topical meaning.
_STRONG_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle adsense advert advertisement adverts breadcrumb breadcrumbs commentlist
    comments disqus navbar pagination popup replies""".split()
)
_WEAK_BOILERPLATE_WORDS = set(
    """advertising alert banner comment consent cookie cookies copyright gdpr modal newsletter
    notice pager promo recommended related reply respond share sharing signup social sponsor
    sponsored subscribe tags""".split()
)
_REGION_WORDS = set(
    "footer header masthead menu nav navigation sidebar toolbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "hentry", "post", "story"}
_FILLER_WORDS = _ARTICLE_WORDS | set(
    """area articles author bar block body bottom box btn button buttons card col column container
    content count form global icon icons inline inner item items js left link links list main media
    meta mobile module outer page panel posts primary reader right secondary section site slot
    stories text this thread title tools top unit user wrap wrapper""".split()
)
_SITE_WORDS = {"brand", "logo", "site"}
_HEADER_WORDS = {"banner", "header", "masthead"}

# A heading named "related-work" or a table row named "header" is not boilerplate.
_FREEFORM_NAME_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6", "th", "thead", "tr"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers like "tag-social", "has-comments" and "ads-enabled" do not identify an element's type.
_MODIFIER_CLASS = re.compile(
    r"\b(?:tag|category|has|no|with|without)[-_]\S*|\bad[-_]hoc"
    r"|(?<!\S)\S*[-_](?:allowed|closed|disabled|enabled|free|off|on|open)(?!\S)"
)
# Classes that position an element off screen.
_OFF_SCREEN = re.compile(
    r"(?<!\S)(?:screen-reader-text|skip-link|sr-only|visually-?hidden)"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def resolve_semantic_tag(
    tag: str, attributes: dict[str, str], in_article_element: bool
) -> str:
    """Map a generic container to a semantic tag using its ARIA role or schema.org property."""
    if tag not in ("div", "section"):
        return tag
    if (role := _primary_role(attributes)) in ("article", "main"):
        return role
    is_body = "articleBody" in attributes.get("itemprop", "") and not in_article_element
    return "article" if is_body else tag


def classify_boilerplate(
    tag: str, attributes: dict[str, str], names: str, in_article: bool
) -> BoilerplateLevel:
    """Classify an element with classes and id ``names``. Headers ``in_article`` belong to the article."""
    if tag in _BOILERPLATE_TAGS or attributes and _is_hidden_or_landmark(attributes):
        return BoilerplateLevel.FURNITURE
    if tag in _FREEFORM_NAME_TAGS:
        is_site_title = tag == "h1" and any(
            words & _SITE_WORDS for words in _tokenize_names(names)
        )
        return BoilerplateLevel.FURNITURE if is_site_title else BoilerplateLevel.CONTENT
    if tag == "form" or tag == "header" and not in_article:
        return BoilerplateLevel.EXTRA
    if (
        tag in ("div", "section")
        and attributes.get("aria-label", "").lower() in _STRONG_BOILERPLATE_WORDS
    ):
        return BoilerplateLevel.EXTRA
    level = _classify_by_name(names, in_article)
    is_landmark = tag in ("article", "main")
    return (
        BoilerplateLevel.CONTENT
        if is_landmark and level is BoilerplateLevel.DOUBTFUL
        else level
    )


@Memoized
def mentions_article(names: str) -> bool:
    """Return whether a class or id contains an article keyword, e.g. "entry-header" or "post-body"."""
    return any(words & _ARTICLE_WORDS for words in _tokenize_names(names))


@Memoized
def names_article(names: str) -> bool:
    """Return whether a class or id has only article keywords, e.g. "post" or "story-12"."""
    return any(words and words <= _ARTICLE_WORDS for words in _tokenize_names(names))


@Memoized
def names_header(names: str) -> bool:
    """Return whether a name is like "page-header" and none is like "site-header" or "cookie-banner"."""
    words = set().union(*_tokenize_names(names))
    other_words = words - _HEADER_WORDS
    return other_words != words and not other_words & (
        _SITE_WORDS | _WEAK_BOILERPLATE_WORDS | _STRONG_BOILERPLATE_WORDS
    )


@Memoized
def is_plainly_furniture(names: str) -> bool:
    """Return whether a name has a strong keyword, like "ad", that marks boilerplate even inline."""
    return any(words & _STRONG_BOILERPLATE_WORDS for words in _tokenize_names(names))


def _is_hidden_or_landmark(attributes: dict[str, str]) -> bool:
    return bool(
        attributes.get("hidden") not in (None, "until-found")
        or attributes.get("aria-hidden") == "true"
        or _primary_role(attributes) in _BOILERPLATE_ROLES
        or attributes.get("itemprop") in _BOILERPLATE_MICRODATA
        or attributes.get("itemtype", "").rpartition("/")[2] in _BOILERPLATE_MICRODATA
        or _INVISIBLE.search(attributes.get("style", ""))
        or _OFF_SCREEN.search(attributes.get("class", ""))
    )


def _primary_role(attributes: dict[str, str]) -> str:
    """Return the first ARIA role; any others are fallbacks."""
    return attributes.get("role", "").strip().lower().partition(" ")[0]


def _tokenize_names(names: str) -> list[set[str]]:
    filtered_names = _MODIFIER_CLASS.sub("", names).split()
    return [set(map(str.lower, _WORD.findall(name))) for name in filtered_names]


@Memoized
def _classify_by_name(names: str, in_article: bool) -> BoilerplateLevel:
    level = BoilerplateLevel.CONTENT
    for words in _tokenize_names(names):
        if words & _STRONG_BOILERPLATE_WORDS:
            return BoilerplateLevel.EXTRA
        weak_words = words & _WEAK_BOILERPLATE_WORDS
        region_words = words & _REGION_WORDS
        if not (weak_words or region_words - ({"header"} if in_article else set())):
            continue
        if (
            words - weak_words - region_words - _FILLER_WORDS
            or {"content", "sidebar"} < words
        ):
            level = max(level, BoilerplateLevel.DOUBTFUL)
        else:
            level = max(
                level, BoilerplateLevel.EXTRA if weak_words else BoilerplateLevel.REGION
            )
    return level
