"""Articles out of invented pages, with and without hints in their markup."""

from __future__ import annotations

from random import Random

import pytest

from tellerlake.llm.alignment import match_trees
from tellerlake.llm.dom import parse_html
from tellerlake.llm.extraction import extract_main_text, extract_site_articles
from tellerlake.llm.wrappers import Wrapper
from tests.llm.corpora import (
    collect_sorted,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.frames import create_dataframe


def article(number: int) -> list[str]:
    return [random_text(10 * number + part, 20) for part in range(1 + number % 4)]


def unmarked_page(number: int) -> str:
    """A page whose markup gives nothing away, and whose legal text is longer than its article."""
    offer = f"<div>{random_text(-1, 9)} today only</div>" if number % 3 == 0 else ""
    paragraphs = "".join(f"<p>{text}" for text in article(number))
    return (
        f"<div><a href=/{number}>{random_text(500 + number, 4)}</a></div>{offer}"
        f"<div><div>Printed for you</div>{paragraphs}<p>Thanks for reading</div>"
        f"<div>{random_text(700 + number, 5)}</div><div>{random_text(999, 30)}</div>"
    )


def test_the_wrapper_alone_tells_content_from_template():
    texts = extract_site_articles([unmarked_page(number) for number in range(1, 13)])
    assert texts == ["\n".join(article(number)) for number in range(1, 13)]


@pytest.mark.parametrize("pages", [1, 2, 12])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=c1>{side}</div><div class=c2><h1>{title}</h1>{text}</div><div class=c3>{talk}",
        "<div><h1>{title}</h1></div><div>{text}</div><div>{talk}</div><div>{side}</div>",
        "<title>{title} | S</title><table><tr><td>{side}<td><h2>{title}</h2>{text}<tr><td>{talk}",
        "<main><article><h1>{title}</h1>{text}<article>{talk}</article></article>{side}</main>",
        "<div class=sidebar-left><div><h2>{title}</h2>{text}</div><div class=sidebar>{side}{talk}",
        "<article class='tag-menu'><h2>{title}</h2>{text}</article><div class=comments>{talk}",
        "<article><h1>{title}</h1>{text}<section><h3>5 Comments</h3>{talk}</section></article>",
        "<div><h1>{title}</h1>{text}<div><span>Advertisement</span>{side}</div></div>",
        "<article><header><h1><a href=/self>{title}</a></h1></header>{text}</article>",
    ],
    ids="numbered bare table nested framed tagged captioned advert linked".split(),
)
def test_unmarked_comments_and_teasers_are_left_out_though_longer(layout, pages):
    def page(number):
        return layout.format(
            title=random_text(900 + number, 4),
            text="".join(f"<p>{text}</p>" for text in article(number)),
            side=f"<p>{random_text(800 + number, 40)}</p>",
            talk="".join(
                f"<div><p>{random_text(1000 * number + n, 30)}</div>" for n in range(5)
            ),
        )

    numbers = range(1, pages + 1)
    expected = [
        "\n".join([random_text(900 + number, 4), *article(number)])
        for number in numbers
    ]
    assert extract_site_articles([page(number) for number in numbers]) == expected


@pytest.mark.parametrize("headline", ["", "<h1>Title</h1>"])
def test_a_caption_does_not_cost_the_article_below_it(headline):
    (text,) = extract_site_articles(
        [f"{headline}<div><p>Sponsored<p>{random_text(1, 40)}</div>"]
    )
    assert text.endswith(random_text(1, 40))


def test_an_optional_box_does_not_shift_the_alignment():
    short = parse_html("<div>top</div><div><ul><li>one</ul></div>")
    long = parse_html("<div>extra</div><div>top</div><div><ul><li>two</ul></div>")
    slots = Wrapper([short, long]).slots
    assert [slots[node] for node in short.children] == [
        slots[node] for node in long.children[1:]
    ]


@pytest.mark.parametrize("lists", [12, 40])
def test_one_long_article_does_not_hide_the_template_of_the_others(lists):
    parts = [
        (random_text(2000 + n, 20), random_text(3000 + n, 5)) for n in range(lists)
    ]
    long = "".join(f"<p>{text}<ul><li>{item}</ul>" for text, item in parts)
    bodies = [f"{long * (n == 5)}<p>{'<p>'.join(article(n))}" for n in range(32)]
    expected = [article(n) for n in range(32)]
    expected[5][:0] = [text for part in parts for text in part]
    texts = extract_site_articles(
        [f"<article>{body}<p>Thanks for reading</article>" for body in bodies]
    )
    assert texts == ["\n".join(blocks) for blocks in expected]


@pytest.mark.parametrize("boxes", [25, 400])
@pytest.mark.parametrize("box", ["<div>{1}</div>", "<div class=c{0}>{1}</div>"])
def test_the_article_is_found_among_many_like_boxes(box, boxes):
    def page(number):
        texts = [random_text(5000 + n, 30 if n < 25 else 3) for n in range(boxes)]
        texts[2], texts[17] = random_text(700 + number, 3), "<p>".join(article(number))
        return "".join(box.format(n, text) for n, text in enumerate(texts))

    assert extract_site_articles([page(n) for n in range(8)]) == [
        "\n".join(article(n)) for n in range(8)
    ]


def test_the_matching_is_as_heavy_as_that_of_the_plain_recurrence():
    def own(slot, node):
        same_style = bool(node.style) and node.style in slot.styles
        shares_block = any(block in slot.blocks for block in node.blocks)
        return 2 + 8 * same_style + shares_block + (tuple(node.blocks) in slot.runs)

    def heaviest(slot, node):
        best = [0] * (len(node.children) + 1)
        for candidate in slot.children:
            row = [0]
            for n, child in enumerate(node.children):
                weight = (
                    heaviest(candidate, child) if candidate.label == child.label else 0
                )
                row.append(max(row[n], best[n + 1], best[n] + weight))
            best = row
        return own(slot, node) + best[-1]

    random = Random(0)
    parts = [
        "<div>",
        "<div class=c1>",
        "<div class=c2>",
        "<ul>a</ul>",
        *"abc",
        *["</div>"] * 5,
    ]
    for size in range(200):
        *earlier, page = (
            parse_html("".join(random.choices(parts, k=size))) for _ in range(4)
        )
        root = Wrapper(earlier).slots[earlier[0]]
        slots = match_trees(root, page)
        assert len(set(slots.values())) == len(slots)
        assert sum(own(slot, node) for node, slot in slots.items()) == heaviest(
            root, page
        )


def test_copies_and_versions_of_one_article_keep_their_text():
    lines = [random_text(number, 15) for number in range(8)]
    versions = [[*lines, f"update {number // 2}"] for number in range(12)]
    pages = [
        f"<div>{random_text(50 + number, 3)}</div><article><p>{'<p>'.join(version)}"
        for number, version in enumerate(versions)
    ]
    assert extract_site_articles(pages) == ["\n".join(version) for version in versions]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("plain &amp; &#233;&eacute; \n text", "plain & éé text"),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><p>a<!-- b -->c",
            "ac",
        ),
        (
            "<p><b>bo</b>ld <a href=x>link</a><br><p>next</i></div><ul><li>x<li>y",
            "bold link\nnext\nx\ny",
        ),
        (
            "<p>seen <span hidden>not</span>too<p style='display: none'>no<p>yes",
            "seen too\nyes",
        ),
        (
            "<header><h1><a href=/>Site</a></h1></header><nav>menu</nav>"
            "<div class=cookieBar>ok</div>"
            "<article><header><h1>Title</h1>by someone</header><p>one<div class='ad-2'>buy</div>"
            "<blockquote>two</blockquote><table><tr><td>3<td>4</table><form>name</form></article>"
            f"<aside>side</aside><div id=comments><article>{random_text(1, 99)}</article></div><footer>f",
            "Title\none\ntwo\n3\n4",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>body</div></form>",
            "Title\nbody",
        ),
        (
            f"<div><h1>Title</h1></div><div class=text>{random_text(2, 20)}",
            f"Title\n{random_text(2, 20)}",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>" + "<div>wide</div>" * 3000, "\n".join(["wide"] * 3000)),
        ("<![bad]><p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(10),
)
def test_a_page_alone_and_beside_its_copy(html, expected):
    assert extract_site_articles([html]) == [expected]
    assert extract_site_articles([html, html]) == [expected] * 2


@pytest.mark.parametrize("depth", [100, 1200])
@pytest.mark.parametrize("level", ["<div>", "<div></div><div>"])
def test_furniture_is_left_out_at_any_depth(level, depth):
    def page(n):
        return (
            f"{level * depth}<nav>menu {n}</nav><p>{'<p>'.join(article(n))}"
            f"<div class=ad>buy {n}</div><aside>side {n}</aside><form>name {n}</form>"
            f"<div class=comment>talk {n}</div><footer>end {n}"
        )

    assert extract_site_articles([page(n) for n in range(2)]) == [
        "\n".join(article(n)) for n in range(2)
    ]


def test_tag_soup_never_fails():
    random = Random(0)
    tags = "div p a h1 li td tr table nav script b article svg br".split()
    forms = ("<{}>", "</{}>", "<{} class=ad>", "<{}/>")
    parts = [form.format(tag) for tag in tags for form in forms]
    parts += ["text ", "<", "&", "<!--", "<?", '"'] * 4
    for _ in range(60):
        assert (
            len(
                extract_site_articles(
                    ["".join(random.choices(parts, k=80)) for _ in range(5)]
                )
            )
            == 5
        )


def test_a_large_host_is_split_and_odd_rows_are_returned(spark, either_size):
    rows = [(n, f"https://Big.example:80/{n}", unmarked_page(n)) for n in range(1, 91)]
    expected = [(n, url, "\n".join(article(n))) for n, url, _ in rows]
    odd = [(100, None, "no host"), (None, "", "long " * 200_000 + "end")]
    odd += [(101, "//b", "twice")] * 2
    empty = [(102, "//b", None), (103, None, "")]
    columns = "page_id bigint, url string, html string"
    pages = with_clashing_columns(create_dataframe(spark, rows + odd + empty, columns))
    assert collect_sorted(
        extract_main_text(pages), "page_id", "url", "text"
    ) == sort_rows(expected + odd + [(n, url, "") for n, url, _ in empty])


def test_the_template_is_decided_over_all_pages_of_a_host(spark, either_size):
    def page(blocks):
        return f"<article><p>{'<p>'.join(blocks)}</article>"

    def with_shared_lines(n):
        kept = [*article(n), *["On seven pages in ten"] * (n % 10 < 7)]
        return page(kept + ["On seventeen pages in twenty"] * (n % 20 < 17)), kept

    def with_rare_layout(n):
        rare = f"<section><p>{'<p>'.join(article(n))}<p>Printed for you</section>"
        return page(article(n)) if n % 50 else rare, article(n)

    def with_rare_box(n):
        box = f"<div>{random_text(-2, 9)}</div>" * (n % 50 == 0)
        return box + unmarked_page(n), article(n)

    def with_copies(n):
        return f"<div>{n}</div>{page(article(min(n, 9)))}", article(min(n, 9))

    def with_versions(n):
        version = [*article(3), f"update {n}"]
        return page(version), version

    sites = (
        with_shared_lines,
        with_rare_layout,
        with_rare_box,
        with_copies,
        with_versions,
    )
    rows = [
        (n, f"//{site.__name__}.example", *site(n))
        for site in sites
        for n in range(200)
    ]
    pages = create_dataframe(
        spark, [row[:3] for row in rows], "page_id bigint, url string, html string"
    )
    expected = sort_rows((n, url, "\n".join(blocks)) for n, url, _, blocks in rows)
    for cohort_pages in (4, 32):
        texts = extract_main_text(pages, cohort_pages)
        assert collect_sorted(texts, "page_id", "url", "text") == expected
