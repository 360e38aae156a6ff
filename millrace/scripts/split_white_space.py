"""Read ``{"text": ...}`` lines from stdin, split each text on ASCII whitespace and print its words as a JSON array."""

import json
import re
import sys

WORD_PATTERN = re.compile(r"\S+", re.ASCII)

if __name__ == "__main__":
    for line in sys.stdin.buffer:
        print(json.dumps(WORD_PATTERN.findall(json.loads(line)["text"])))
