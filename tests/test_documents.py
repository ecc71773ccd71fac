"""Tests for parsing web pages, scanned documents and invoices. Pages, files and model responses are synthetic."""

import re
import time
from html.parser import HTMLParser

import pyarrow.parquet as pq

from careloom.operators.documents.invoices import enrich_invoices
from careloom.plans.documents import jobs
from careloom.plans.inputs import load_parsed_invoices
from tests.fake_models import make_failing_reply
from tests.helpers import (
    assert_same_rows,
    file_row,
    collect_by_key,
    call_log_row,
    collect_sorted_rows,
    write_files,
)

HEADINGS = {
    "h1": "title",
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], "section_header"),
}
BLOCK_TAGS = {
    *HEADINGS,
    "p",
    "li",
    "ul",
    "div",
    "nav",
    "article",
    "footer",
    "table",
    "body",
}


class ReferenceHtmlParser(HTMLParser):
    """Reference implementation that extracts page elements with Python's HTML tokenizer."""

    def __init__(self, html):
        super().__init__()
        self.pieces, self.hidden = [["text", ""]], 0
        self.feed(html)
        self.close()

    def on_tag(self, tag, opens):
        if tag in ("head", "script", "style"):
            self.hidden += 1 if opens else -1
        elif tag in BLOCK_TAGS and not self.hidden:
            self.pieces.append(
                [
                    (
                        {**HEADINGS, "table": "table"}.get(tag, "text")
                        if opens
                        else "text"
                    ),
                    "",
                ]
            )
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")

    def handle_starttag(self, tag, attrs):
        self.on_tag(tag, opens=True)

    def handle_endtag(self, tag):
        self.on_tag(tag, opens=False)

    def handle_data(self, data):
        if not self.hidden:
            self.pieces[-1][1] += data

    def elements(self):
        normalized = [
            (kind, re.sub(r"\s+", " ", text, flags=re.ASCII).strip(" "))
            for kind, text in self.pieces
        ]
        return [
            (i, *element)
            for i, element in enumerate(
                (item for item in normalized if item[1]), start=1
            )
        ]


def make_ocr_response(text):
    return {
        "document": {"elements": [{"type": "text", "content": text}], "page_count": 1}
    }


def test_sample_pages_match_reference_parser(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], *element)
        for page in pages
        for element in ReferenceHtmlParser(page["html"] or "").elements()
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.parse_html_pages(spark, sample_dir)), expected
    )


def test_parses_malformed_html(spark, data):
    html = (
        '<!DOCTYPE html><HEAD><title>no</title><script>"</head><!--"</script></HEAD><header>top</header>'
        '<!-- <script> --><H1 title="a>b">A&nbsp;&amp;lt;<b>B</b></h1><h3>open<p>1 < 2<br/>&lt;p&gt;<pre>\n x</pre>'
        "<table><tr><th>k</th><td>v&#33;</td></tr></table><ul> </ul><style>p{}</style><li>end &amp"
    )
    pages = [
        {"page_id": 1, "html": html},
        {"page_id": 2, "html": None},
        {"page_id": 3, "html": ""},
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            jobs.parse_html_pages(spark, data.put(pages=pages))
        )
    ] == [
        ("text", "top"),
        ("title", "A\u00a0&lt;B"),
        ("section_header", "open"),
        ("text", "1 < 2 <p> x"),
        ("table", "k v!"),
        ("text", "end &"),
    ]


def test_decoder_is_called_only_for_scans_without_logged_response(
    spark, data, calls, tmp_path
):
    files = {
        "a.md": "Invoice number: A",
        "b.pdf": "logged",
        "c.docx": "new",
        "d.png": "bad",
        "e.txt": b"\xff",
    }
    data.put(
        endpoint_logs=[
            call_log_row(
                1, "parser", "logged", "binary", make_ocr_response("Invoice number: B")
            )
        ]
    )
    decoder = calls.backend(
        "decoder", make_failing_reply(b"bad", make_ocr_response("Invoice number: C"))
    )

    invoices_df = jobs.invoice_details(
        spark, data.dir, folder=write_files(tmp_path / "in", files), decoder=decoder
    )
    assert collect_sorted_rows(
        invoices_df, "path", "invoice_number", "tables", "parse_error"
    ) == [
        ("invoice/a.md", "A", [], None),
        ("invoice/b.pdf", "B", [], None),
        ("invoice/c.docx", "C", [], None),
        ("invoice/d.png", None, None, "no_reply: refused"),
        ("invoice/e.txt", None, None, "bad_encoding"),
    ]
    assert calls.new_requests() == ["bad", "new"]


def test_extraction_and_summary_fall_back_to_labelled_fields_on_model_failure(
    spark, data, calls
):
    texts = {"1": "Billed to Kim", "2": "bad\nCustomer name: Lee", "3": ""}
    data.put(
        data_files=[
            file_row(f"invoice/{name}.md", text) for name, text in texts.items()
        ]
    )
    extractor = calls.backend(
        "extractor",
        make_failing_reply("bad", {"customer_name": "Kim", "total_amount": 5}),
    )
    summarizer = calls.backend("summarizer", make_failing_reply("bad", "Kim pays."))

    invoices_df = jobs.invoice_details(
        spark, data.dir, extractor=extractor, summarizer=summarizer
    )
    assert collect_by_key(
        invoices_df, "path", "customer_name", "total_amount", "summary"
    ) == {
        "invoice/1.md": ("Kim", "5", "Kim pays."),
        "invoice/2.md": ("Lee", None, "An unnumbered invoice bills Lee."),
        "invoice/3.md": (None, None, None),
    }
    assert len(calls.new_calls()) == 4


def test_invoice_total_is_read_from_text_with_table_fallback(spark, data):
    table = "| Item | Qty | Unit price | Amount |\n|-|\n| A | 1 | $1.00 | $1,000.00 |\n| Total | | | $1,000.00 |\n"
    texts = {
        "table": table,
        "text": table + "Total amount: $9.00",
        "none": "Total amount: $9.00",
    }
    data.put(
        data_files=[
            file_row(f"invoice/{name}.md", text) for name, text in texts.items()
        ]
    )
    assert collect_sorted_rows(jobs.invoice_reconciliation(spark, data.dir)) == [
        ("invoice/none.md", 0, None, 9, "text", "incomplete"),
        ("invoice/table.md", 1, 1000, 1000, "table", "match"),
        ("invoice/text.md", 1, 1000, 9, "text", "mismatch"),
    ]
    enriched_df = enrich_invoices(
        load_parsed_invoices(spark, data.dir), include_tables=True
    )
    assert (
        collect_by_key(enriched_df, "path", "full_text")["invoice/table.md"]
        == table.strip()
    )


def test_duplicate_scans_are_decoded_once_across_folders_and_runs(
    spark, data, workspace, calls
):
    data.put(
        data_files=[
            file_row("a/x.PDF", "same"),
            file_row("b/y.pptx", "same"),
            file_row("c.txt", "text"),
        ]
    )
    decoder = calls.backend(
        "decoder", make_failing_reply(b"bad", make_ocr_response("words"))
    )
    for expected_requests in (["same"], []):
        decoded_df = jobs.decode_scanned_documents(
            spark, data.dir, workspace.root, decoder=decoder
        )
        assert collect_by_key(decoded_df, "path", "full_text") == {
            "a/x.PDF": "words",
            "b/y.pptx": "words",
        }
        assert calls.new_requests() == expected_requests


def test_scans_report_no_backend_error_without_decoder(spark, sample_dir):
    rows = collect_sorted_rows(
        jobs.decode_scanned_documents(spark, sample_dir), "full_text", "parse_error"
    )
    assert set(rows) == {("", "no_backend")}


def test_json_with_large_strings_or_duplicate_keys_parses_in_new_session(spark, data):
    large_string_row = call_log_row(
        1,
        "parser",
        "a",
        "binary",
        {"document": {"elements": [{"type": "table", "content": "x" * 21_000_000}]}},
    )
    duplicate_key_row = call_log_row(2, "parser", "b", "binary", {}) | {
        "body": '{"error_status": "a", "error_status": "b"}'
    }
    new_session = spark.newSession()
    assert collect_sorted_rows(
        jobs.document_status(
            new_session, data.put(endpoint_logs=[large_string_row, duplicate_key_row])
        )
    ) == [
        (1, True, None, None, 1, 1),
        (2, True, None, "b", None, None),
    ]


def test_large_pages_with_unclosed_tags_parse_fully_within_time_limit(spark, data):
    unclosed = "if a<b then " * 90_000
    pages = [
        f"<h1>Code</h1>{unclosed}",
        f"<p>kept{'<p ' * 300_000}>too",
        f'{unclosed} x=">"',
    ]
    data.put(pages=[{"page_id": i, "html": page} for i, page in enumerate(pages)])
    start_time = time.monotonic()
    assert collect_sorted_rows(
        jobs.parse_html_pages(spark, data.dir), "page_id", "element_no", "content"
    ) == [
        (0, 1, "Code"),
        (0, 2, unclosed.strip()),
        (1, 1, "kept"),
        (1, 2, "too"),
        (2, 1, f'{unclosed}x=">"'),
    ]
    assert time.monotonic() - start_time < 30
