"""Lines in which personal data is marked, from which the tagger learns.

All names, addresses and numbers are made up. Only the number of digits that stand
together matters, so a few entries per way of writing are enough.
"""

from __future__ import annotations

#: What surrounds an entry: ``{}`` stands for it.
FRAMES = (
    "{}", "please write to {} before noon", "reach me under {} , thanks", "and then {} was noted in the list",
    "Contact: {}", "the old entry {} is gone", "we found {} there twice",
)

#: Ways to write each kind. Other kinds and plain numbers teach the tagger what to leave alone.
WRITTEN = {
    "email": (
        "jane.roe@mail.example.org", "j_roe@example.org", "roe (at) example.org", "jane.roe [at] mail.example.org",
        "roe (at) example (dot) org", "jane [at] mail [dot] example [dot] org",
    ),
    "ip": ("192.0.2.17", "10.0.0.1", "198.51.100.204", "192[.]0[.]2[.]17", "172[.]16[.]254[.]3", "10[.]0[.]0[.]1",
           "192.0[.]2[.]1", "10(.)0(.)0(.)1", "198(.)51(.)100(.)204"),
    "card": (
        "4000000000000002", "4000 0000 0000 0002", "4000-0000-0000-0002", "4000.0000.0000.0002", "3400 000000 00009",
        "4000_0000_0000_0002", "4000/0000/0000/0002",
    ),
    "phone": (
        "+1 (201) 555-0123", "(201) 555-0123", "201-555-0123", "201.555.0123", "+44 20 7946 0123", "020 7946 0123",
        "0049 30 5550 1234", "+12015550123", "1-201-555-0123", "(0201) 555012", "+49 (0)30 5550-123",
        "0201/555012", "+1/201/555/0123",
    ),
    "": (
        "version 4.0", "version 3.", "release 2.4.1", "1999", "2024-01-31", "31.12.2024", "12/31/2024", "12:45",
        "12:45:30", "3.50", "1,250.75", "$1,250", "50%", "page 12", "pages 12-14", "1999-2004", "chapter 3 part 2",
        "17", "3 4 5 6", "100 200 300 400", "1 000 000", "12 000 items", "no. 123456", "order 20240131",
        "id 9001234567", "0x7f3a", "a1b2c3", "\"04dbebab91ab85687d33ee\"", "token = \"9f62c0ffee\"", "#1234", "@jane",
        "B2B", "mp3", "10kg", "4x4", "ISBN 978-3-16-148410-0", "1.2.3", "v1.2.3.4-beta", "section 1.2.3.4.5", "3rd of May",
        "CC BY-NC 4.0.", "Apache License Version 2.0", "5 + 7 = 12", "[12]", "(12)", "(2004)", "12.5 to 14.5", "24/7",
    ),
}


def labelled_lines() -> list[str]:
    """Every entry in every frame, marked as ``<kind>entry</kind>``."""
    return [frame.format(f"<{kind}>{entry}</{kind}>" if kind else entry)
            for kind, entries in WRITTEN.items() for entry in entries for frame in FRAMES]
