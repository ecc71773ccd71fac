"""Small randomly generated tables of edge cases: nulls, ties, duplicates, skewed keys and malformed documents.

All names, messages, identifiers and corrupted texts are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from careloom.operators.service.policies import RETURN_POLICY
from tests.helpers import reply_template, sha256_hex

NAMES = [
    "Quorvane Fleet Desk",
    "Quorvane Fleet Desk",
    "Ana O'Neil",
    "ana o'neil",
    " Ana O'Neil",
    "Zoë",
    "",
    None,
]
CATEGORIES = [
    "Returns",
    "Returns",
    " RETURNS ",
    "Device Issue",
    "technical support",
    "(none)",
    "Billing",
    "",
    None,
]
VERSIONS = ["v2", "v2", "v3", "v3", "", None]
FRAGMENTS = [
    "router",
    "Router",
    "bill",
    "refund",
    "señal",
    "SEÑAL",
    "mi",
    "thanks",
    "angry",
    "urgent",
    "how",
    "order",
    "ERR-7150",
    "err7150",
    "e-123",
    "BIL-123456",
    "xE-555",
    "_E-555_",
    "éE999é",
    "TICK-1",
    "TICK-12",
    "tick-3",
    "a.b@example.com",
    "x@example.org+y@example.org",
    "IMEI 123456789",
    "imei 1234567890123456",
    "192.0.2.1",
    "0000-1111 2222-3333",
    "(555) 555-0100",
    "é555-555-0101",
    "cus-12",
    "SUB-7x",
    "[MASKED]",
    ".",
    "!!",
    " ,,",
    "?",
    "...",
    " ;",
    "\n",
    "\t",
    "  ",
    "\u00a0",
    "\u2028",
    "\r\n",
    "画面",
    "🙂",
    "\uffee",
    "\nDevice: X1 ",
    "\ndevice:",
    "\nLOCATION:  Mill Lane",
    "{{name}}",
    "%s",
    "$1",
    "\\",
    '"',
    "KB-1",
]
RARE_WORDS = [f"w{i}" for i in range(150)]
INVOICE_LINES = [
    "# Invoice",
    "## Sold to",
    "####### deep",
    "#",
    "#  wide",
    "",
    "  ",
    "plain text",
    "\fsecond page",
    "\t| a |\r",
    "Customer name: Ana O'Neil",
    "CUSTOMER NAME: Quorvane Fleet Desk ",
    "Customer name:",
    "Customer address: 1 Way",
    "Invoice number: INV-1",
    "invoice number: INV-2",
    "Invoice date: 2024-06-01",
    "Invoice date: 2024-02-30",
    "Invoice date: 2025-05-20",
    "Total amount: $1,010.00",
    "Total amount: 10.00",
    "Total amount: -$5.00",
]
ITEM_LINES = [
    "| Case | 2 | $5.00 | $10.00 |",
    "|Phone|x|$1,000.00|$1,000.00",
    "| Credit | 99999999999 | -$5.00 | -$5.00 |",
    "| Total | | | $10.00 |",
    "| Total | | | n/a |",
    "| short | 1 |",
    "| a | 1 | $1 | $1.0 | extra |",
    "| | | | |",
]


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.questions = [self.text(5) for _ in range(14)]
        self.transcripts = [self.text(12) or " " for _ in range(8)]

    def some(self, values, max_count):
        return self.random.choices(values, k=self.random.randint(0, max_count))

    def maybe(self, value):
        return None if self.random.random() < 0.15 else value

    def text(self, max_fragments=25):
        fragments = self.some(FRAGMENTS, max_fragments) + self.some(RARE_WORDS, 3)
        self.random.shuffle(fragments)
        return self.maybe(" ".join(fragments))

    def time(self):
        days_ago = self.pick([0, 0, 1, 9, 10, 30, 31, 32, 100, 365, 366, 396, 397])
        return datetime(2025, 5, 31) - timedelta(
            days=days_ago, minutes=self.pick([0, 0, 30, 61, 1439.999])
        )

    def question(self):
        question = self.pick(self.questions)
        return question and self.pick([question, question.upper(), f" {question} "])

    def vector(self):
        values = [float(self.pick([-1, 0, 0, 1, 3])) for _ in range(3)] + [0.0] * 29
        invalid = [
            None,
            [],
            values[:31],
            [None] + values[1:],
            [float("nan")] + values[1:],
            [float("inf")] + values[1:],
        ]
        return self.pick(invalid + [values] * 18)

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.some(rows, 10) + [rows[0]] * 20
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def as_json(self, value):
        text = json.dumps(value, sort_keys=True)
        return self.pick(
            [text] * 10
            + [f" {text}\n", text[:-2], text + "}", text + " 1", "", "null", "[]", None]
        )

    def interactions(self):
        for i in range(160):
            yield {
                "interaction_id": i,
                "customer_id": self.pick(["CUS-1", "CUS-2", "CUS-3", "", None]),
                "name": self.pick(NAMES),
                "date_time": self.maybe(self.time()),
                "issue_category": self.pick(CATEGORIES),
                "issue_description": self.text(self.pick([3, 25])),
                "purchased_on": self.maybe(
                    self.time().date() - timedelta(self.pick([0, 30, 400]))
                ),
                "price": self.maybe(
                    Decimal(self.pick(["0.00", "0.10", "10.10", "999.99"]))
                ),
                "defective": self.pick([True, False, None]),
            }

    def policies(self):
        for i in range(12):
            yield {
                "policy_id": i,
                "policy": self.pick([RETURN_POLICY] * 3 + [RETURN_POLICY.lower()]),
                "policy_details": self.text(),
                "last_updated": self.maybe(
                    self.time().date() - timedelta(self.pick([0, 30]))
                ),
                "window_days": self.pick([30, 31, 400, None]),
                "defective_window_days": self.pick([60, 400, None]),
                "fee_flat": self.maybe(Decimal("2.50")),
                "fee_pct": self.maybe(Decimal("5.00")),
                "max_returns": self.pick([3, 8, None]),
            }

    def tickets(self):
        descriptions = [self.text(10) for _ in range(25)]
        for i in range(60):
            yield {
                "ticket_id": f"TICK-{i}",
                "customer_id": self.pick(["CUS-1", "CUS-9", None]),
                "category": self.pick(["Billing", " technical", "other", None]),
                "priority": self.pick(["Low", "HIGH", None]),
                "status": self.pick(["Open", None]),
                "created_at": self.maybe(self.time()),
                "resolved_at": self.maybe(self.time()),
                "description": self.pick(descriptions),
                "resolution": self.pick([self.text(), self.text(400), None]),
            }

    def articles(self):
        for i in range(50):
            yield {
                "article_id": f"KB-{i}",
                "article_type": self.pick(["Policy", "Policy", "policy", None]),
                "title": self.pick(["Returns", "Returns", "returns", "", None]),
                "last_updated": self.maybe(self.time()),
                "body": self.pick(
                    [
                        self.text(),
                        self.text(),
                        "- " * self.pick([159, 160, 199, 200, 201, 359, 360]),
                    ]
                ),
                "embedding": self.vector(),
            }

    def damaged(self, text):
        data = text.encode()
        corrupted = [
            b"\xef\xbb\xbf" + data,
            data.replace(b"\n", b"\r\n"),
            data + b"\xff",
            data[: len(data) // 2],
            b"",
        ]
        return self.pick(corrupted + [data] * 6)

    def header(self, fields):
        lines = [
            f"{key}:{self.pick([' ', '', '  '])}{value}"
            for key, value in fields
            if self.maybe(key)
        ]
        return "\n".join(lines)

    def header_time(self):
        edge_cases = [
            "2025-02-30 10:00:00",
            "2025-05-31",
            "2025-05-31 24:00:00",
            "2025-05-31 00:00:00Z",
            "",
        ]
        return self.pick(
            [
                str(self.time()),
                str(self.time()),
                self.time().isoformat(),
                self.pick(edge_cases),
            ]
        )

    def invoice_blocks(self):
        table = "\n".join(
            [
                "| Item | Qty | Unit price | Amount |",
                "|-|-|-|-|",
                *self.some(ITEM_LINES, 3),
            ]
        )
        return self.some([*INVOICE_LINES, *[f"\n{table}\n"] * 3], 16)

    def files(self):
        for i in range(40):
            article = [
                ("ID", f"KB-{self.pick([1, 2, 3, 4, 70, 71])}"),
                ("Type", self.pick(["FAQ", "a/b=é", ""])),
            ]
            article += [
                ("Category", "x" * self.pick([1, 300])),
                ("Title", "A: b"),
                ("Title", "later"),
            ]
            article += [
                ("Tags", self.pick(["a, b ,a,,", ",", ""])),
                ("Last Updated", self.header_time()),
            ]
            body = self.pick(["", "\n", f"\n{self.text()}\n---\nID: KB-9\n"])
            yield f"knowledge_base/a b/{i}%20é.txt", self.damaged(
                f"{self.header(article)}\n---{body}"
            )

            ticket = [
                ("Ticket ID", f"TICK-{self.pick([1, 2, 3, 4, 70, 71])}"),
                ("Status", "Closed"),
            ]
            ticket += [
                ("Created", self.header_time()),
                ("Resolved", self.header_time()),
            ]
            sections = ["DESCRIPTION"] * (i % 5 > 0) + self.some(
                ["DESCRIPTION", "RESOLUTION", "RESOLUTION"], 2
            )
            ticket_body = "".join(
                f"\n---\n{name}:\n---" + self.pick(["", f"\n{self.text()}"])
                for name in sections
            )
            yield f"support_tickets/2025/{i}.txt", self.damaged(
                self.header(ticket) + ticket_body
            )

            yield f"invoice/{i}.{self.pick(['md', 'txt'])}", self.damaged(
                "\n".join(self.invoice_blocks())
            )
            yield f"invoice/scans/{i}.{self.pick(['pdf', 'png', 'MD'])}", b"%%PDF\xff%d" % (
                i % 30
            )
            yield f"audio/_{i}.{self.pick(['mp3', 'WAV', 'm4a', 'mp3.log'])}", b"\xff" * (
                i % 30
            ) * 9
        yield "audios/stray.mp3", b"1"

    def calls(self, files, tickets):
        for path, content in files:
            if path.startswith("invoice/scans"):
                elements = [
                    {
                        "type": "table" if "|" in block else "text",
                        "content": self.maybe(block.strip("\n")),
                    }
                    for block in self.invoice_blocks()
                ]
                elements += self.some(
                    [
                        7,
                        None,
                        {"type": "figure"},
                        {"type": ["a"], "content": {"a": [1, True]}},
                    ],
                    2,
                )
                document = {
                    "elements": self.pick([elements] * 6 + [[], "pending", None, {}]),
                    "page_count": self.pick(
                        [1, "2", "-3", -4, 2.5, 2**31, "two", True, None]
                    ),
                }
                status = self.pick([None, None, "locked", {"code": 7}])
                yield "parser", content, ["binary"], {
                    "document": document,
                    "error_status": status,
                }
            if path.startswith("audio/"):
                text = self.pick(self.transcripts)
                shapes = [
                    {"text": text},
                    {"text": 4, "transcript": text},
                    {"text": ""},
                    text,
                    {"a": 1},
                    None,
                    [1],
                ]
                predictions = self.pick(
                    [[self.pick(shapes), "next"]] * 6 + [[], {"0": text}, text]
                )
                yield "speech", content, [
                    "split_int",
                    "split_str",
                    "inputs",
                    "other",
                ], {"predictions": predictions}
        for text in [*self.transcripts, ""] * 3:
            parts = [
                {
                    "content": self.some(
                        [{"text": "a"}, {"text": ""}, {"text": 1}, None], 3
                    )
                },
                {},
                {"content": 1},
            ]
            response_fields = {
                "output_text": self.pick(["direct", "", 3]),
                "output": self.some(parts, 3),
                "choices": self.some(
                    [{"message": {"content": self.pick(["chat", "", None, 5])}}, {}], 2
                ),
            }
            yield "assistant", text, ["input", "messages", "other"], dict(
                self.some(list(response_fields.items()), 4)
            )
        for ticket in tickets[:12]:
            response = {
                "choices": [
                    {
                        "message": {
                            "content": self.pick(
                                ["high", " Low\n", "urgent", "high.", 1, None]
                            )
                        }
                    }
                ]
            }
            yield "priority", ticket["description"] or "", ["messages"], response

    def logs(self, files, tickets):
        calls = [*self.calls(files, tickets), *self.calls(files[:100], tickets)]
        for i, (endpoint, payload, shapes, response) in enumerate(calls):
            yield {
                "call_id": i,
                "called_at": self.time(),
                "endpoint": endpoint,
                "input_sha256": sha256_hex(payload),
                "shape": self.pick(shapes),
                "http_status": self.pick([200, 200, 200, 200, 503, None]),
                "body": self.as_json(response),
            }

    def doc_ids(self):
        return self.some(
            ["KB-1", "KB-2", "KB-3", "KB-10", "KB-11", "TICK-1", "", None], 4
        )

    def traces(self):
        for i in range(120):
            answer = self.text(8)
            passages = [
                {"doc_id": doc_id, "text": self.pick([answer, self.text(), None])}
                for doc_id in self.doc_ids()
            ]
            spans = [
                {"step": step, "duration_ms": self.pick([0, 5, 5, 2**31 - 1, None])}
                for step in ("a", "b", None)
            ]
            yield {
                "trace_id": i,
                "ts": self.maybe(self.time()),
                "user_id": self.pick([1, 1, 2, 3, None]),
                "app_version": self.pick(VERSIONS),
                "question": self.question(),
                "retrieved": self.maybe([self.maybe(passage) for passage in passages]),
                "answer": answer,
                "spans": self.maybe(self.some([*spans, None], 4)),
                "latency_ms": self.pick([0, 10, 3000, 3001, 2**31 - 1, None]),
                "tokens": self.pick([1, 2**31 - 1, None]),
                "error": self.pick([None, None, None, "", "timeout"]),
            }

    def feedback(self):
        for i in range(400):
            yield {
                "feedback_id": i,
                "trace_id": self.pick(
                    [0, self.random.randrange(130), self.random.randrange(130)]
                ),
                "reviewer_id": self.pick([1, 2, None]),
                "reviewer_role": self.pick(["user", "user", "expert", "Expert"]),
                "label": self.pick(
                    ["good", " GOOD", "bad", "Bad ", "unsure", "great", None]
                ),
                "created_at": self.maybe(self.time()),
            }

    def records(self):
        for i in range(40):
            question = self.pick(
                [*self.questions[:8], f" {self.questions[0]}".upper(), " ", 7]
            )
            expected = {
                "expected_facts": self.some([self.text(), self.text(), 1], 2),
                "expected_docs": self.doc_ids(),
            }
            guidelines = [
                {"kind": kind, "phrase": self.pick(["ROUTER", ".", "", None])}
                for kind in ("include", "avoid", "tone")
            ]
            yield {
                "record_id": i,
                "dataset": self.pick(["main", "main", "a/b", ""]),
                "version": self.pick([-1, 1, 2, 10]),
                "inputs": self.as_json({"question": question, "channel": "chat"}),
                "expectations": self.as_json(
                    self.pick([expected] * 5 + [{"expected_facts": "router"}])
                ),
                "guidelines": self.maybe(self.some([*guidelines, None], 3)),
                "tags": self.maybe(self.some(["a", None], 2)),
                "updated_at": self.maybe(self.time()),
            }

    def term_rules(self):
        labels = {
            "category": ["Billing", "Technical", "billing"],
            "priority": ["low", "high", "critical"],
            "sentiment": ["positive", "negative", "other"],
            "route": ["documents", "lookup"],
            "glossary": ["my", "$1 \\", "router"],
        }
        for i, rule_set in enumerate(list(labels) * 10):
            term = self.pick(FRAGMENTS[:12])
            label = self.pick(labels[rule_set])
            weight = self.pick([-1, 0, 1, 1, 2])
            yield {
                "rule_id": i,
                "rule_set": rule_set,
                "term": term,
                "label": label,
                "weight": weight,
            }

    def tables(self):
        files = list(self.files())
        tickets = list(self.tickets())
        template = "{{{name}}} %s $1 \\ {{agent}} {{issue_description}}{{issue_category}}{{name}}"
        return {
            "cust_service_data": self.with_repeats(list(self.interactions())),
            "policies": self.policies(),
            "support_tickets": tickets,
            "knowledge_base": self.articles(),
            "data_files": [
                {"path": path, "modified_at": self.time(), "content": content}
                for path, content in files
            ],
            "endpoint_logs": self.with_repeats(list(self.logs(files, tickets))),
            "support_requests": [
                {
                    "request_id": i,
                    "name": self.pick(NAMES),
                    "question": self.question(),
                    "embedding": self.vector(),
                }
                for i in range(40)
            ],
            "traces": self.with_repeats(list(self.traces())),
            "trace_feedback": self.with_repeats(list(self.feedback())),
            "eval_records": self.with_repeats(list(self.records())),
            "term_rules": self.term_rules(),
            "prompt_templates": [
                reply_template(i, version, f"{i}{template}")
                for i, version in enumerate([10, 10, 9])
            ],
            "pages": [{"page_id": i, "html": self.text()} for i in range(10)],
            "conversations": [
                {
                    "conv_id": self.pick([1, 1, 2, 3]),
                    "turn": self.maybe(
                        self.random.randrange(-3, 30) * self.pick([1, 40_000])
                    ),
                    "role": self.pick(
                        ["user", "user", "assistant", "assistant", "User", None]
                    ),
                    "text": self.question(),
                }
                for _ in range(200)
            ],
        }
