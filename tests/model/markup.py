"""Parse HTML into element trees using the standard library's HTML tokenizer."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)


def squeeze(text):
    return " ".join((text or "").split()) or None


@dataclass(eq=False)
class Node:
    tag: str
    attrs: dict
    parent: "Node | None" = None
    content: list = field(default_factory=list)

    def walk(self):
        for child in self.content:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def below(self, *tags, css=None):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node)
            and (not tags or node.tag in tags)
            and (not css or css in node.words("class"))
        ]

    def words(self, attribute):
        return self.attrs.get(attribute, "").split()

    def later_siblings(self, tag):
        siblings = self.parent.content[self.parent.content.index(self) + 1 :]
        return [node for node in siblings if getattr(node, "tag", None) == tag]

    @property
    def links(self):
        return [node for node in self.below("a") if "href" in node.attrs]

    @property
    def text(self):
        return squeeze(
            "".join(node if isinstance(node, str) else " " for node in self.walk())
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {key: value or "" for key, value in attrs}, self.path[-1])
        self.path[-1].content.append(node)
        if tag not in VOID_ELEMENTS:
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]
        self.handle_data(" ")

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].content.append(data)

    def handle_comment(self, data):
        self.handle_data(" ")

    handle_decl = handle_comment


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]
