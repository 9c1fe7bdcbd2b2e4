"""A small labelled table of page blocks, on which the main-text classifier is trained.

The pages are made up.  Each row holds a page and a label for each of its
text blocks in page order: 1 for main text, 0 for everything else.
"""

_LONG = ("The river rose again in the night and by morning the lower fields lay under a brown sheet of water, "
         "so the farmers moved their animals up to the old quarry road and waited there for the rain to end.")
_NEXT = ("Nobody in the valley could remember a spring like it, though the church book tells of two floods that "
         "took the mill bridge and left fish in the gardens behind the school.")
_SHORT = "The council meets on Monday to decide who pays for the new bridge."
_MENU = "<a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>About us</a>"

LABELLED_PAGES = (
    (f"<nav><ul><li>{_MENU}</li></ul></nav><div class='ad'>Buy a boat today, while the offer lasts.</div>"
     f"<article><h1>Flood</h1><p>{_LONG}<p>Rain.<p>{_NEXT}</article><footer>&copy; The Valley Post</footer>",
     "000" "0" "1111" "0"),
    (f"<header><h2>The Valley Post</h2></header><main><h1>High water</h1><p>{_NEXT}</p><p>So it goes.</p>"
     f"<div class='share'>Share this page with your friends</div><p>{_LONG}</p></main>"
     f"<section id='comments'><p>{_NEXT}</p><p>Well said.</p></section>",
     "0" "111" "0" "1" "00"),
    (f"<div><ul><li>{_MENU}</li></ul></div><div><p>{_LONG}</p><p>{_NEXT}</p><p>{_LONG}</p></div>"
     f"<div><a href='/x'>Older posts</a></div><div><a href='/y'>Newer posts</a></div>",
     "000" "111" "00"),
    (f"<aside><p>{_LONG}</p><p>{_NEXT}</p></aside><article><p>Wet.</p><p>Very wet.</p>"
     f"<p><a href='/map'>See the map</a></p><p>{_NEXT}</p></article>"
     "<form><p>Your name and your address, please, so that we can write to you every week.</p></form>",
     "00" "1111" "0"),
    (f"<div class='cookie-notice'><p>{_LONG}</p></div><div><p>{_NEXT}</p><p>{_LONG}</p><p>{_NEXT}</p></div>"
     f"<div>Imprint</div>",
     "0" "111" "0"),
    (f"<article><h1>Short</h1><p>It rained.</p></article><div class='comment'><p>{_LONG}</p></div>"
     f"<div id='sidebar'><p>{_NEXT}</p><ul><li>{_MENU}</li></ul></div>",
     "11" "0" "0000"),
    (f"<div>Log in</div><div><a href='/t'>Topics</a></div><div><p>{_LONG}</p><p>{_LONG}</p></div>"
     f"<div><a href='/1'>One more story about the flood and the people who live near the river</a></div>"
     f"<div><a href='/2'>Another story about the flood and what the mayor said about it on Monday</a></div>",
     "00" "11" "00"),
    (f"<main><p><a href='/s'>The first report</a></p><p>One word.</p><aside><p>{_LONG}</p></aside></main>"
     f"<footer><p>{_NEXT}</p></footer>",
     "11" "0" "0"),
    ("<article><h1>Dry at last</h1><p>The sun came out.</p><p>Good.</p></article>", "111"),
    ("<main>Only this.</main>", "1"),
    (f"<div class='menu'>Sections</div><article><p>{_LONG}</p><p>End.</p></article>", "0" "11"),
    (f"<div><a href='/h'>Home</a></div><p>{_NEXT}</p><p>{_LONG}</p>", "0" "11"),
    (f"<p>{_LONG}</p>", "1"),
    (f"<nav><a href='/h'>Home</a></nav><article><p>{_LONG}</p></article><footer><a href='/i'>Imprint</a></footer>",
     "0" "1" "0"),
    ("<article><p>Rain again.</p><p>Mud.</p><p>It was a long week.</p></article><nav><a href='/n'>Next</a></nav>",
     "111" "0"),
    (f"<div><p>{_NEXT}</p></div><div><a href='/n'>Next</a></div>", "1" "0"),
    (f"<article><h1>Mud</h1><nav><a href='#1'>Part one</a></nav><p>{_NEXT}</p><div class='related'>More</div>"
     f"<p>Dust.</p></article><div>All rights reserved</div>", "1" "0" "1" "0" "1" "0"),
    (f"<div><p>Welcome back.</p><p>{_NEXT}</p></div><article><h1>Flood</h1><p>{_LONG}</p><p>Rain.</p></article>"
     f"<div><p>{_LONG}</p><p>Write to us.</p></div>", "00" "111" "00"),
    (f"<main><p>{_NEXT}</p><p>Mud.</p></main><p>{_NEXT}</p><p>All prices include tax.</p>", "11" "00"),
    (f"<article><h1>Tides</h1><ul><li>Noon.</li><li>Midnight.</li><li><a href='/t'>All tides</a></li></ul><div>High water</div>"
     "<table><tr><td>Mill</td><td>2 m</td></tr><tr><td>School</td><td>1 m</td></tr></table>"
     "<div><a href='/m'>Map</a></div></article>", "1" "111" "1" "1111" "1"),
    ("<div>Menu</div><main><div>Mud.</div><div><a href='/d'>Dust</a></div><ol><li>Rain</li><li>Snow</li></ol></main>", "0" "1111"),
    (f"<main><ul><li>Boats</li><li>Sandbags</li></ul><div>{_NEXT}</div><dl><dt>Pump</dt><dd>Two</dd></dl></main>", "11111"),
    # Pages that mark neither their article nor, in part, its paragraphs.
    (f"<div>Log in</div><div><a href='/t'>Topics</a></div><h1>Flood</h1><p>Wet.</p><p>Very wet.</p><p>{_LONG}</p><p>So it goes.</p>"
     f"<p>The end.</p><div><a href='/n'>Next</a></div><div>Imprint</div>", "00" "111111" "00"),
    (f"<div class='page'><h2>Dry at last</h2><p>The sun came out.</p><p>Good.</p></div><div>Contact</div>", "111" "0"),
    (f"<p><a href='/h'>Home</a> <a href='/n'>News</a></p><h1>High water</h1><p>{_NEXT}</p><p>Rain.</p>"
     f"<p><a href='/1'>One more story about the flood</a></p>", "0" "111" "0"),
    (f"<div>Menu</div><div>Today</div><div>{_LONG}</div><div>Then it rained.</div><div>{_NEXT}</div><div>Dust.</div><div>{_LONG}</div>"
     f"<div><a href='/n'>Next</a></div><div>All rights are reserved by this paper</div><div><a href='/i'>Imprint</a></div>",
     "00" "11111" "000"),
    (f"<div>Sections</div><div><a href='/w'>Weather</a></div><div>{_NEXT}</div><div>Mud.</div><div>{_LONG}</div>"
     f"<div><a href='/a'>All stories</a></div><div>Contact us</div>", "00" "111" "00"),
    (f"<div>Sections</div><div><a href='/w'>Weather</a></div><div>{_SHORT}</div><div><a href='/a'>All stories</a></div>"
     f"<div>{_SHORT}</div><div>Mud.</div><div>{_SHORT}</div><div><a href='/c'>Contact</a></div>", "00" "1" "0" "111" "0"),
    ("<div>Menu</div><article><p>First it rained, then it snowed.</p></article><div>Contact</div>", "0" "1" "0"),
)
