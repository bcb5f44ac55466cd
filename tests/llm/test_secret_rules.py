"""The secret scan against plain rules, and on texts made up to be as bad as possible."""

import base64
import random
import re

from mailsieve.llm import secret_scan


def nested(depth):
    """DER sequences around an integer."""
    data = b"\x02\x01\x05"
    for _ in range(depth):
        size = len(data).to_bytes(4, "big")
        data = b"\x30\x84" + size + data
    return data


def test_nesting_of_any_depth_is_read():
    deep = nested(5000)
    assert secret_scan._der(deep, 0, len(deep)) and not secret_scan._der(deep[:-1] + b"", 0, len(deep) - 1)
    assert not secret_scan._der(deep[:-3] + b"\x99\x01\x05", 0, len(deep))
    text = base64.b64encode(deep).decode()
    assert [k for _, _, k in secret_scan.find_secrets(text)] == ["key"]
    header = base64.urlsafe_b64encode(b'{"alg":' + b"[" * 100_000).decode().rstrip("=")
    assert secret_scan.find_secrets(f"{header}.e30.x") == [] and secret_scan.is_signed_token(
        base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=") + ".e30.x")


def test_base_findings_follow_their_patterns():
    rules = {"assign": r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"assign": 12, "access": 18, "hex": 16}
    rng = random.Random(7)
    parts = ["password", "PASSWD", "api_key", "apikey", "Token", "secret", "AKIA", "ABCDEF01234567", "abcdef0123456789", "0f", "=", ":", " ", '"', "'", "é", "\n", "x.y-z"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        wanted = []
        for kind, rule in rules.items():
            for m in re.finditer(rule, text, re.I | re.A if kind == "assign" else re.A):
                if len(m[2] if kind == "assign" else m[0]) >= least[kind]:
                    wanted.append((m.start(), m.end(), kind))
        found = [f for f in secret_scan.find_secrets(text) if f[2] in rules]
        assert found == sorted(wanted, key=lambda f: (f[0], secret_scan.KINDS.index(f[2]))), text
