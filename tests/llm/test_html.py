import random

from velozone.llm.html import extract_text, visible_text


def test_blocks_lists_and_inline_text():
    page = """<!doctype html><html><head><title>No</title><style>p{}</style></head><body><h1>Head &amp;
      shoulders</h1><p>One<b> bold</b>word<br>next <p>Two<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>tail
      <div>in<div>ner</div></div><pre>\n  keep  this\n    so</pre><blockquote>said<p>more</blockquote>"""
    assert visible_text(page) == ("Head & shoulders\n\nOne boldword\nnext\n\nTwo\n\n- a\n- b\n  3. x\n  4. y\n- c\n\ntail\nin\nner\n\n"
                                  "  keep  this\n    so\n\n  said\n\n  more")


def test_table_cells_line_up_without_end_tags():
    page = "<table><caption>Prices</caption><tr><th>Item<th>Cost<tr><td>Apples<td>3<tr><td>A <i>pear</i><td>12 <br>each</table>end"
    assert visible_text(page) == "Prices\nItem    Cost\nApples  3\nA pear  12 each\n\nend"


def test_hidden_content_is_left_out():
    page = """a<script>if (a < b) "</p>"</script><div hidden>x<p>y</div><span style="display: none">z</span><p style='color:red'>b
      <template>t</template><!-- c --><noscript>n</noscript><input type=hidden value=v><a href="/x?hidden=1">c</a><textarea>d<b></textarea>"""
    assert visible_text(page) == "a\n\nb cd<b>"


def test_head_and_body_tags_may_be_left_out():
    head = "<html><head>\n<meta charset=utf-8><title>T</title><script>s</script> <noscript><p>n</p></noscript>\n"
    assert visible_text(head + "<p>Hello<p>you") == "Hello\n\nyou"
    assert visible_text(head + "Hello <b>you</b>") == "Hello you"
    assert visible_text(head + "Hello") == "Hello"
    assert visible_text(head + "</head><body>Hello") == visible_text(head + "<body>Hello") == "Hello"
    assert visible_text(head) == ""


def test_odd_markup():
    assert visible_text(None) == visible_text("") == visible_text("<p></p><!-- open") == ""
    assert visible_text("1 < 2 && 3 > 2 </nothing> <") == "1 < 2 && 3 > 2 <"
    assert visible_text("<div>" * 20000 + "deep" + "</div>" * 20000) == "deep"
    assert visible_text("<a title='\">'>x</a> <b>y") == "x y"
    assert visible_text("x" * 1_000_000) == "x" * 1_000_000
    assert visible_text("<" * 50_000) == "<" * 50_000


def test_text_survives_a_round_trip():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé&<") for _ in range(rng.randrange(1, 7)))
    quote = lambda s: s.replace("&", "&amp;").replace("<", "&lt;")
    for _ in range(50):
        paragraphs = [" ".join(word() for _ in range(rng.randrange(1, 12))) for _ in range(rng.randrange(1, 9))]
        page = "".join(f"<p class='x'>{quote(p)}{rng.choice(['', '</p>', '</p> '])}" for p in paragraphs)
        assert visible_text(page) == "\n\n".join(paragraphs)


def test_table_of_pages(frame, spark):
    schema = "page_id long, html string, text int, url string"
    rows = [(1, "<p>x", 7, "u"), (2, None, None, None), (None, "", 7, "u"), (1, "<p>x", 7, "u")]
    out = extract_text(frame(rows, schema))
    assert out.columns == ["page_id", "url", "text"]
    assert sorted(map(str, out.collect())) == sorted(map(str, [
        *[r for r in spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (2, None, None), (None, "u", "")], out.schema).collect()]]))
    assert extract_text(spark.createDataFrame([], schema)).count() == 0


def test_malformed_markup_keeps_text_and_stays_fast():
    assert visible_text("<p title='it>Hello</p>there") == "Hello\n\nthere"  # the quote is never closed
    assert visible_text("a <!-- b > c") == "a" and visible_text("a > b </p") == "a > b"
    words = [f"w{i}" for i in range(20_000)]
    assert visible_text("".join(f"<div><b>{w} </i>" for w in words)).split() == words
    assert visible_text("".join(f"<blockquote>{w}" for w in words[:3000])).split() == words[:3000]
    assert visible_text("<i hidden>" + "<b>" * 3000 + "x" + "</b>" * 3000 + "y</i>z") == "z"
    assert len(visible_text("<a " * 200_000)) == 600_000 - 1


def test_tables_that_arrange_the_page_read_like_the_page():
    page = "<h1>Title</h1><p>First paragraph.<p>Second.<ul><li>a<li>b</ul><pre>x\n  y</pre><table><tr><td>n<td>1<tr><td>mm<td>2</table>"
    alone = visible_text(page)
    assert alone == "Title\n\nFirst paragraph.\n\nSecond.\n\n- a\n- b\n\nx\n  y\n\nn   1\nmm  2"
    assert visible_text(f"<table><tr><td>{page}</table>") == alone
    assert visible_text(f"<table><tr><td><table><tr><td>{page}</table></table>") == alone
    assert visible_text(f"<table><tr><td>Menu<td>{page}<td>End</table>") == f"Menu\n\n{alone}\n\nEnd"


def test_cells_over_several_columns_or_rows_line_up():
    page = """<table><tr><th rowspan=2>Name<th colspan="2">Contact<th>Age<tr><td>mail<td>phone<td>years
              <tr><td>Ann<td>a@b.example<td>12<td>30<tr><td colspan=3>all of them together<td>x</table>"""
    assert visible_text(page) == ("Name  Contact             Age\n"
                                  "      mail         phone  years\n"
                                  "Ann   a@b.example  12     30\n"
                                  "all of them together      x")
    assert visible_text("<table><tr><td colspan=99999 rowspan=99999>a<td>b<tr><td>c</table>").split() == ["a", "b", "c"]
